"""Declared schemas of every table the jobs read or write.

Nothing is inferred: Parquet, CSV and streaming sources are all read against these
types, so a digit-only identifier keeps its leading zeros and a timestamp stays
naive local time (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ROSTER = _struct(("ID", S), ("PLANT", S), ("MNAME1", S), ("MNAME2", S), ("ST", S))

UNITS = _struct(
    ("unit_id", S), ("source_id", S), ("plant", S), ("name1", S), ("name2", S),
    ("state", S), ("name", S), ("start_url", S), ("external_domain", S),
    ("is_searched", B), ("searched_at", TS), ("is_scraped", B),
    ("page_count", L), ("document_count", L), ("match_count", L),
)

SEARCH_RESPONSES = _struct(("unit_id", S), ("payload", S), ("error", S), ("searched_at", TS))

RESPONSES = _struct(
    ("url", S), ("attempt", I), ("status", I),
    ("headers", T.MapType(S, S, True)), ("body", T.BinaryType()),
    ("error_class", S), ("fetched_at", TS),
)

CRAWL_LOG = _struct(
    ("referring_url", S), ("url", S), ("host", S), ("content_type", S),
    ("run_id", S), ("logged_at", TS),
)

DOWNLOAD_LOG = _struct(
    ("url", S), ("relative_path", S), ("file_hash", S), ("download_status", S),
    ("host", S), ("run_id", S),
)

TEXTS = _struct(("file_hash", S), ("pages", T.ArrayType(S, True)), ("error", S))

FAILURE_LOG = _struct(("line", S), ("run_id", S))

UNIT_DOMAINS = _struct(("unit_id", S), ("domain", S))

KNOWN_FORMS = _struct(("unit_id", S), ("form_year", I))

RULES = _struct(("host", S), ("path_prefix", S), ("allow", B))

SUFFIXES = _struct(("suffix", S))

CANDIDATES = _struct(
    ("unit_id", S), ("searched_at", TS), ("rank", I), ("start_url", S),
    ("name", S), ("is_searched", B),
)

VERDICTS = _struct(("unit_id", S), ("path", S), ("is_match", B))

QUARANTINE = _struct(("path", S), ("error", S))

UNIT_PAGES = _struct(
    ("unit_id", S), ("referring_url", S), ("url", S), ("host", S), ("content_type", S), ("run_id", S),
)

UNIT_DOCUMENTS = _struct(
    ("unit_id", S), ("start_url", S), ("url", S), ("path", S), ("file_hash", S),
    ("download_status", S), ("host", S), ("run_id", S),
)

# Log runs already ingested, per log kind, with the attempt whose rows count.
# One row for each file that brought rows of a run; logs that are no files have empty names.
INGESTED_RUNS = _struct(("kind", S), ("run_id", S), ("folder", S), ("file", S), ("attempt", S))

# Headerless CSV run logs, as a crawler appends them: column order is positional.
CRAWL_LOG_CSV = _struct(("referring_url", S), ("url", S), ("host", S), ("content_type", S))
DOWNLOAD_LOG_CSV = _struct(
    ("url", S), ("relative_path", S), ("file_hash", S), ("download_status", S), ("host", S),
)

UNIT_SNAPSHOTS = _struct(
    ("unit_id", S), ("snapshot_at", TS), ("start_url", S), ("is_searched", B), ("is_scraped", B),
    ("page_count", L), ("document_count", L), ("match_count", L),
)

# Tables held in a data folder as ``<name>.parquet``.
TABLES: dict[str, T.StructType] = {
    "roster": ROSTER,
    "unit_state": UNITS,
    "search_responses": SEARCH_RESPONSES,
    "responses": RESPONSES,
    "crawl_log": CRAWL_LOG,
    "download_log": DOWNLOAD_LOG,
    "texts": TEXTS,
    "failure_log": FAILURE_LOG,
    "unit_domains": UNIT_DOMAINS,
    "known_forms": KNOWN_FORMS,
    "rules": RULES,
    "suffixes": SUFFIXES,
    "unit_snapshots": UNIT_SNAPSHOTS,
}
