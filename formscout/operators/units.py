"""The unit table: building it from a roster, checking it, and keyed updates.

Parquet tables cannot be updated in place, so every "update" here is a left join of
the unit table to a source that is unique on ``unit_id``, followed by a choice
between the new and the old value on a match marker. Units without a match keep
their old values, nulls included; no update ever inserts a unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formscout.functions.names import rstrip_white
from formscout.functions.urls import host_of
from formscout.schemas import UNITS

UNIT_COLUMNS = [f.name for f in UNITS.fields]


def _cleaned_roster(roster: DataFrame) -> DataFrame:
    return roster.select(
        F.concat(F.col("ID"), F.col("PLANT")).alias("unit_id"),
        F.col("ID").alias("source_id"),
        F.col("PLANT").alias("plant"),
        F.coalesce(rstrip_white("MNAME1"), F.lit("")).alias("name1"),
        F.coalesce(rstrip_white("MNAME2"), F.lit("")).alias("name2"),
        F.coalesce(F.col("ST"), F.lit("")).alias("state"),
    )


def rejected_roster_rows(roster: DataFrame) -> DataFrame:
    """Roster rows that cannot form a key: null ``ID`` or null ``PLANT``."""
    return roster.filter(F.col("ID").isNull() | F.col("PLANT").isNull()).withColumn(
        "reason", F.when(F.col("ID").isNull(), F.lit("null_id")).otherwise(F.lit("null_plant")))


def _roster_by_key(roster: DataFrame) -> DataFrame:
    cleaned = _cleaned_roster(roster).filter(F.col("unit_id").isNotNull())
    row = F.struct("name1", "name2", "state", "source_id", "plant")
    return cleaned.groupBy("unit_id").agg(
        F.min(row).alias("kept"),
        F.count_distinct(row).alias("n_variants"),
    )


def load_units(roster: DataFrame) -> DataFrame:
    """Build the unit table from a raw roster.

    The key is ``ID + PLANT`` with no separator; rows missing either part are
    rejected. Names lose trailing white space (tabs and Unicode spaces too) and a
    null becomes ''. ``name = name1 + ' ' + name2`` keeps its trailing space when
    ``name2`` is empty. Repeated rows count once; when one key has differing rows the
    smallest by (name1, name2, state) in binary order is kept. Flags start false,
    the start URL and the three counters start null.
    """
    kept = _roster_by_key(roster).select("unit_id", "kept.*")
    return kept.select(
        "unit_id", "source_id", "plant", "name1", "name2", "state",
        F.concat(F.col("name1"), F.lit(" "), F.col("name2")).alias("name"),
        F.lit(None).cast("string").alias("start_url"),
        F.lit(None).cast("string").alias("external_domain"),
        F.lit(False).alias("is_searched"),
        F.lit(None).cast("timestamp_ntz").alias("searched_at"),
        F.lit(False).alias("is_scraped"),
        F.lit(None).cast("bigint").alias("page_count"),
        F.lit(None).cast("bigint").alias("document_count"),
        F.lit(None).cast("bigint").alias("match_count"),
    )


def match_years(units: DataFrame, last_year: DataFrame) -> DataFrame:
    """This year's units against last year's, by exact unit_id: one row per unit of either.

    ``status`` is 'new', 'gone', 'renamed' or 'kept'; names are compared exactly. The start
    URL and external domain are last year's.
    """
    now = units.select("unit_id", F.col("name").alias("new_name"), F.lit(True).alias("is_listed"))
    before = last_year.select("unit_id", F.col("name").alias("old_name"), "start_url", "external_domain",
                              F.lit(True).alias("was_listed"))
    status = (F.when(F.col("was_listed").isNull(), "new").when(F.col("is_listed").isNull(), "gone")
              .when(~F.col("new_name").eqNullSafe(F.col("old_name")), "renamed").otherwise("kept"))
    return now.join(before, "unit_id", "full").select(
        "unit_id", status.alias("status"), F.when(F.col("is_listed"), F.col("new_name")).otherwise(F.col("old_name")).alias("name"),
        "start_url", "external_domain")


def conflicting_keys(roster: DataFrame) -> DataFrame:
    """Keys whose roster rows still differ after cleaning, with the number of variants."""
    return _roster_by_key(roster).filter(F.col("n_variants") > 1).select("unit_id", "n_variants")


def constraint_violations(df: DataFrame, key: str = "unit_id",
                          required: tuple[str, ...] = ("unit_id", "name")) -> DataFrame:
    """Rows breaking a table's rules: each ``required`` column not null, ``key`` unique.

    One row per broken (rule, key value) with the number of rows breaking it; rules
    are named ``null_<column>`` and ``duplicate_<key>``, and null keys form one group.
    A single aggregation on the key serves every rule.
    """
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in required]
    per_key = df.groupBy(key).agg(*aggs)
    rules = [
        F.struct(F.lit(f"null_{c}").alias("rule"),
                 F.when(F.col(f"__null_{c}") > 0, F.col(f"__null_{c}")).alias("n_rows"))
        for c in required
    ] + [F.struct(F.lit(f"duplicate_{key}").alias("rule"),
                  F.when(F.col(key).isNotNull() & (F.col("__n") > 1), F.col("__n")).alias("n_rows"))]
    return (per_key.select(F.col(key), F.inline(F.array(*rules)))
            .filter(F.col("n_rows").isNotNull())
            .select(F.col(key), "rule", F.col("n_rows").cast("bigint").alias("n_rows")))


def units_named(units: DataFrame, name: str) -> DataFrame:
    """Units whose full name is exactly ``name`` (trailing space included)."""
    return units.filter(F.col("name") == F.lit(name))


def units_to_search(units: DataFrame) -> DataFrame:
    """Units that still need a web search: no start URL and no external domain."""
    return units.filter(F.col("start_url").isNull() & F.col("external_domain").isNull())


# Search term and the sites left out of every search.
SEARCH_TERM = "employee health insurance"
SEARCH_EXCLUSIONS = ("-site:wikipedia.org -site:facebook.com -site:linkedin.com "
                     "-site:indeed.com -site:glassdoor.com -site:google.com")


def search_strings(units: DataFrame, term: str = SEARCH_TERM,
                   exclusions: str = SEARCH_EXCLUSIONS) -> DataFrame:
    """Search text per unit to search: name, state, term and exclusions, space-joined.

    The name keeps its trailing space, so an empty second name part gives two spaces.
    A null part is skipped.
    """
    return units_to_search(units).select(
        "unit_id",
        F.concat_ws(" ", F.col("name"), F.col("state"), F.lit(term), F.lit(exclusions)).alias("query"),
    )


def with_host(units: DataFrame, url_col: str = "start_url", out: str = "host") -> DataFrame:
    """Add the network location of the start URL, as the attribution joins use it."""
    return units.withColumn(out, host_of(url_col))


def unit_hosts(units: DataFrame) -> DataFrame:
    """(unit_id, host) for units whose start URL has a non-empty host."""
    return with_host(units).select("unit_id", "host").filter(F.col("host") != "")


def update_units(units: DataFrame, source: DataFrame, assignments: dict, when=None) -> DataFrame:
    """Keyed update: left join ``source`` (unique on unit_id) and rewrite columns.

    ``assignments`` maps a unit column to its new value as a Column over the joined
    row. A unit is updated when it has a source row and ``when`` (a Column, default
    true) holds; every other unit keeps its values, nulls included.
    """
    marker = "__matched"
    joined = units.join(source.withColumn(marker, F.lit(True)), "unit_id", "left")
    hit = F.coalesce(F.col(marker), F.lit(False))
    if when is not None:
        hit = hit & F.coalesce(when, F.lit(False))
    out = [
        (F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
        for c in units.columns
    ]
    return joined.select(*out)
