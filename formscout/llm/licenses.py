"""License notices found by exact seeds and confirmed within a bounded number of edits.

A notice of n characters that occurs with at most k edits keeps at least one of k + 1
pieces of it unchanged (pigeonhole). The pieces are searched as plain byte strings, and
only around their hits does the ``regex`` library look for the notice with up to k edits.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.llm.common import raw_texts, read_table, rows_of

# Phrases whose exact places are counted, with their labels.
BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further short notices that add labels.
OTHER_NOTICES = {
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
# One edit is allowed for each started run of this many characters.
CHARS_PER_EDIT = 12
# A first word of at most this many characters must stand unchanged: one edit makes "mit" of "bit" or "it".
EXACT_CHARS = 3

# Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
_FOLD = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
              for b in range(256))

SCHEMA = ("n_words long, matches array<struct<label: string, notice: string, first_word: long,"
          " words: long, edits: int, base: boolean>>")


@dataclass(frozen=True)
class Notice:
    phrase: bytes
    label: str
    base: bool
    edits: int
    seeds: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern


def _notice(phrase: str, label: str, base: bool) -> Notice:
    edits = max(1, len(phrase) // CHARS_PER_EDIT)
    cuts = [len(phrase) * i // (edits + 1) for i in range(edits + 2)]
    seeds = tuple((a, phrase[a:b].encode()) for a, b in zip(cuts, cuts[1:]))
    first = len(phrase.split(" ")[0])
    fixed = first if first <= EXACT_CHARS else 0
    exact, free = (regex.escape(part, literal_spaces=True).encode() for part in (phrase[:fixed], phrase[fixed:]))
    pattern = regex.compile(rb"(?b)(?<= )%s(?:%s){e<=%d}(?= )" % (exact, free, edits))
    return Notice(phrase.encode(), label, base, edits, seeds, pattern)


def find_notices(words: bytes, notices: list[Notice]) -> list[tuple[Notice, int, int, int]]:
    """(notice, start, end, edits) in words joined, led and followed by single spaces."""
    found = []
    for notice in notices:
        size, spans, looked = len(notice.phrase), {}, set()
        for offset, seed in notice.seeds:
            at = words.find(seed)
            while at >= 0:
                start = at - offset
                if start not in looked:
                    looked.add(start)
                    if start > 0 and words.startswith(b" " + notice.phrase + b" ", start - 1):
                        spans[start] = (start + size, 0)
                    else:
                        left = max(0, start - notice.edits - 1)
                        if hit := notice.pattern.search(words, left, start + size + notice.edits + 1):
                            edits = sum(hit.fuzzy_counts)
                            if edits < spans.get(hit.start(), (0, 99))[1]:
                                spans[hit.start()] = (hit.end(), edits)
                at = words.find(seed, at + 1)
        end = -1
        exact = sorted(s for s, (_, edits) in spans.items() if not edits)
        for start, (stop, edits) in sorted(spans.items()):
            # A near match that touches an exact one is the same place read less well.
            before = bisect_left(exact, stop)
            if edits and (start < end or before and start < exact[before - 1] + size):
                continue
            found.append((notice, start, stop, edits))
            end = stop
    return found


def word_numbers(words: bytes, places: Iterable[int]) -> dict[int, int]:
    """The number of the word that starts at each place, from 0."""
    numbers, last, seen = {}, 0, -1
    for place in sorted(places):
        seen += words.count(b" ", last, place)
        numbers[place] = seen
        last = place
    return numbers


def _scan(notices: list[Notice]):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            counts, matches = [], []
            for text in raw_texts(batch):
                words = text.translate(_FOLD).split()
                joined = b" %s " % b" ".join(words)
                counts.append(len(words))
                found = find_notices(joined, notices)
                numbers = word_numbers(joined, {start for _, start, _, _ in found})
                matches.append([
                    {"label": n.label, "notice": n.phrase.decode(), "first_word": numbers[start],
                     "words": joined.count(b" ", start, end) + 1, "edits": edits, "base": n.base}
                    for n, start, end, edits in found])
            kind = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()),
                                       ("words", pa.int64()), ("edits", pa.int32()), ("base", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(matches, kind)],
                ["doc_id", "n_words", "matches"])
    return scan


def scan_licenses(docs: DataFrame, base: dict[str, str] | None = None,
                  others: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, its number of words and every
    notice found, as a span of words with its edits.

    Null and empty texts have no words and no matches; repeated rows each give a row; other
    columns of ``docs`` are ignored.
    """
    notices = ([_notice(p, label, True) for p, label in (BASE_NOTICES if base is None else base).items()]
               + [_notice(p, label, False) for p, label in (OTHER_NOTICES if others is None else others).items()])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_scan(notices), f"doc_id {kind}, {SCHEMA}")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names, with the places of the base phrases."""
    exact = F.filter("matches", lambda m: m["base"] & (m["edits"] == 0))
    starts = F.transform(exact, lambda m: m["first_word"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    closeness = F.transform("matches", lambda m: 1 - m["edits"] / F.length(m["notice"]))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))
