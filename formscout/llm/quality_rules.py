"""Quality rules: repetition in the text, and how well a public vocabulary fits it.

Ordinary text of a language spends a typical number of characters on a token, rarely falls
back to single bytes and uses its tokens with a typical entropy. Shouting, symbol noise,
word lists and repeated words do not. The typical values are the medians over all documents
of a language, and a document is rejected outside a band of several deviations around one.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formscout.llm.common import raw_texts, read_table, rows_of, small_join, stored
from formscout.llm.tokens import plain_ids, rank_encoder

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Half the width of each band: so many median deviations, and at least this much.
DEVIATIONS = 8.0
LEAST_WIDTH = {"chars_per_token": 0.25, "fallback_share": 0.08, "entropy": 0.12}

_SPACES = b" \t\n\v\f\r"
# Bytes that continue a character, and so do not start a code point.
_CONTINUED = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in _SYMBOLS)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found more than once, the first included."""
    if len(words) <= window:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for k in range(window):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + len(runs)]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges = np.bincount(starts, minlength=len(words) + 1)
    edges = edges - np.bincount(starts + window, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of ``COUNTS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _SPACES + _CONTINUED)), len(text.translate(None, _NOT_SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _measure(vocabulary: str, schema: pa.Schema):
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(vocabulary)
        partial = np.array([len(t) == 1 and t[0] > 127 for t in map(encoder.decode_single_token_bytes, range(encoder.n_vocab))])
        for batch in rows_of(batches):
            rows = []
            for text in raw_texts(batch):
                counts = text_counts(text)
                ids = plain_ids(encoder, text.decode("utf-8", "replace"))
                if len(ids) > 1:
                    share = np.unique(ids, return_counts=True)[1] / len(ids)
                    entropy = float(-(share * np.log2(share)).sum() / np.log2(len(ids)))
                    rows.append((*counts, counts[1] / len(ids), float(partial[ids].mean()), entropy))
                else:
                    rows.append((*counts, None, None, None))
            added = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *schema.names])
    return measure


def with_measures(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with its counts, chars_per_token, fallback_share and entropy (0 to 1) per row."""
    fields = [(c, pa.int64()) for c in COUNTS] + [(c, pa.float64()) for c in LEAST_WIDTH]
    names = [f"{c} long" for c in COUNTS] + [f"{c} double" for c in LEAST_WIDTH]
    schema = StructType(list(docs.schema.fields))
    for name in names:
        schema = schema.add(*name.split())
    return docs.mapInArrow(_measure(vocabulary, pa.schema(fields)), schema)


def judged(docs: DataFrame, vocabulary: str, keep_text: bool = True) -> DataFrame:
    """``docs`` (text, lang, ...) with the measures, base_failed and kept for every row.

    Null and empty texts have no words and fail. A null language has bands of its own.
    Columns of ``docs`` named like an added one are replaced; repeated rows agree. Without
    ``keep_text`` the text itself is left out of the result.
    """
    added = (*COUNTS, *LEAST_WIDTH, "base_failed", "kept")
    docs = docs.drop(*added, "band_key").withColumn("band_key", F.coalesce("lang", F.lit("")))
    measured = with_measures(docs, vocabulary)
    measured = stored(measured if keep_text else measured.drop("text"), "quality-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    plain = measured.filter(~failed)
    middle = plain.groupBy("band_key").agg(*[F.percentile_approx(c, 0.5).alias(f"{c}_mid") for c in LEAST_WIDTH])
    middle = stored(middle, "quality-medians")
    width = small_join(plain, middle, "band_key").groupBy("band_key").agg(*[
        F.percentile_approx(F.abs(F.col(c) - F.col(f"{c}_mid")), 0.5).alias(f"{c}_dev") for c in LEAST_WIDTH])
    bands = stored(small_join(middle, stored(width, "quality-widths"), "band_key"), "quality-bands")
    inside = F.lit(True)
    for c, least in LEAST_WIDTH.items():
        reach = F.greatest(F.col(f"{c}_dev") * DEVIATIONS, F.lit(least))
        inside = inside & F.coalesce(F.abs(F.col(c) - F.col(f"{c}_mid")) <= reach, F.lit(True))
    return (small_join(measured, bands, "band_key", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & inside).select(*[c for c in measured.columns if c != "band_key"], "base_failed", "kept"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def passing(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with the columns they came with."""
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    found = judged(docs.select(rest.alias("row"), "text", "lang"), vocabulary or default_vocabulary()).filter("kept")
    return found.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judged(docs, default_vocabulary(), keep_text=False).drop("lang")
