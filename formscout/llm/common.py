"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.session import work_dir

# A table is broadcast only up to this many rows; beyond, it is joined by a shuffle.
BROADCAST_ROWS = 500_000
# Remainder of crc32(id as text) by 4 whose labels are held out from every fit.
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_join(df: DataFrame, small: DataFrame, on: list[str] | str, how: str = "inner") -> DataFrame:
    """Join a stored table that is broadcast if its counted rows stay under the limit."""
    few = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(small) if few else small, on, how)


def held_out(doc_id: str = "doc_id"):
    """Whether the label of a document is kept for evaluation only."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents for each label value, outside the
    held-out fold; the smallest id hashes are taken, so reruns fit on the same documents."""
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out()))
    picked = [usable.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              for value in (0, 1)]
    return (docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))


def matrix_sums(vectors: DataFrame, products) -> dict[int, np.ndarray]:
    """Square matrices summed over all tasks, by their size. ``products`` is a ``mapInArrow``
    function that returns (size, dimension, products): rows of one matrix per task and size."""
    rows = (vectors.mapInArrow(products, "size int, dimension int, products array<double>")
            .select("size", "dimension", F.posexplode("products").alias("other", "value"))
            .groupBy("size", "dimension", "other").agg(F.sum("value").alias("value"))
            .groupBy("size", "dimension").agg(F.sort_array(F.collect_list(F.struct("other", "value")))["value"].alias("row")))
    found: dict[int, dict[int, list[float]]] = {}
    for size, dimension, row in rows.collect():
        found.setdefault(size, {})[dimension] = row
    return {size: np.array([rows[d] for d in sorted(rows)]) for size, rows in found.items()}


def matrix_rows(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """What a task returns to ``matrix_sums``."""
    for size, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([size] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
            ["size", "dimension", "products"])


def rows_of(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to few rows, to bound the Python objects alive at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null reads as empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def strings(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return [value or "" for value in batch.column(column).to_pylist()]
