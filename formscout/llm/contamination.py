"""Finding the questions and answers of benchmarks inside documents.

Every run of ``WINDOW_WORDS`` words of a benchmark item, or the whole of a shorter item, is a
pattern of one Aho-Corasick automaton. Patterns and documents are compared as plain words:
A-Z in lower case, anything but letters and digits as a gap. The automaton reads a document
once, however many patterns there are, and each match is traced back to the words and to the
characters of the text as it was.

Documents are never shuffled. Patterns reach the tasks in blocks of bounded size, so a very
large benchmark costs further scans instead of memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.llm.common import raw_texts, read_table, rows_of, stored

WINDOW_WORDS = 10
# Patterns in one automaton, some 200 bytes for each of their words.
BLOCK_PATTERNS = 50_000

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SCANNED = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("hits", pa.list_(pa.int64())), ("start", pa.list_(pa.int64())), ("end", pa.list_(pa.int64()))])


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def _patterns(window: int):
    def patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            found = set()
            for item, text in zip(batch.column("item").to_pylist(), raw_texts(batch)):
                words = plain_words(text)
                found |= {(b" ".join(words[i:i + window]), item) for i in range(max(1, len(words) - window + 1)) if words}
            pattern, item = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(pattern, pa.binary()), pa.array(item, pa.string())], ["pattern", "item"])
    return patterns


def _automaton(patterns: list[tuple[bytes, list[str]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, items in patterns:
        # One character for each byte; the blanks around a pattern keep it from ending inside a word.
        automaton.add_word(f" {pattern.decode('latin-1')} ", (pattern.count(b" ") + 1, items))
    automaton.make_automaton()
    return automaton


def _character_spans(text: bytes, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of words (first, end) start and end in a text, in characters."""
    data = np.frombuffer(text, np.uint8)
    inside = np.r_[False, np.frombuffer(text.translate(_PLAIN), np.uint8) != 32, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    return characters[edges[0::2][runs[:, 0]]], characters[edges[1::2][runs[:, 1] - 1]]


def _scan(patterns: list[tuple[bytes, list[str]]], columns: list[str]):
    """Add the matches of these patterns to those that earlier scans have found."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(patterns)
        for batch in rows_of(batches):
            rows = []
            for text, items, hits in zip(raw_texts(batch), batch.column("items").to_pylist(), batch.column("hits").to_pylist()):
                words = plain_words(text)
                matches = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} ")) if patterns and words else []
                if not matches and not hits:
                    rows.append((len(words), 0, [], [], [], []))
                    continue
                gaps = np.cumsum([0, *(len(w) + 1 for w in words)])
                ends = np.searchsorted(gaps, [end for end, _ in matches])
                firsts = ends - np.array([size for _, (size, _) in matches], np.int64)
                old = np.array(hits, np.int64).reshape(-1, 2)
                depth = np.bincount(np.r_[firsts, old[:, 0]].astype(np.int64), minlength=len(words) + 1)
                depth = np.cumsum(depth - np.bincount(np.r_[ends, old[:, 1]].astype(np.int64), minlength=len(words) + 1))
                runs = np.flatnonzero(np.diff(np.r_[0, depth > 0])).reshape(-1, 2)
                named = set(items).union(*{id(names): names for _, (_, names) in matches}.values())
                rows.append((len(words), int((runs[:, 1] - runs[:, 0]).sum()), sorted(named), runs.ravel(),
                             *_character_spans(text, runs)))
            added = [pa.array(c, f.type) for c, f in zip(zip(*rows), _SCANNED)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *added], [*columns, *_SCANNED.names])
    return scan


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit, items and spans for every row of ``docs`` (doc_id, text).

    ``items`` are the ids, as sorted strings, of the ``benchmark`` rows (item_id, text) of which
    some window occurs; ``spans`` are the (start, end) characters of the text that lie inside
    such occurrences, and ``n_hit`` the words in them. Null and empty texts have no words on
    either side; an item without an id is named by an empty string, and rows that repeat an
    id are one item. Repeated documents are returned as often; other columns are ignored.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    patterns = stored(items.mapInArrow(_patterns(window), "pattern binary, item string")
                      .groupBy("pattern").agg(F.sort_array(F.collect_set("item")).alias("items")), "benchmark-patterns")
    blocks = max(1, -(-patterns.count() // BLOCK_PATTERNS))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = "n_words long, n_hit long, items array<string>, hits array<long>, start array<long>, end array<long>"
    found = docs.select("doc_id", "text", F.array().cast("array<string>").alias("items"), F.array().cast("array<long>").alias("hits"))
    for block in range(blocks):
        some = patterns.filter(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == block)
        some = [(bytes(row["pattern"]), row["items"]) for row in some.collect()]
        if block < blocks - 1:
            found = stored(found.mapInArrow(_scan(some, ["doc_id", "text"]), f"doc_id {kind}, text string, {scanned}"), "benchmark-scan")
        else:
            found = found.mapInArrow(_scan(some, ["doc_id"]), f"doc_id {kind}, {scanned}")
    return found.select("doc_id", "n_words", "n_hit", "items", F.arrays_zip("start", "end").alias("spans"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and a digest of the items found."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
