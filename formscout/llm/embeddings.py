"""Near-duplicate vectors by cosine similarity, compared tile by tile in PCA order.

The principal axes of all vectors (from one distributed sum of outer products) order the
dimensions by how much they tell. Each label's vectors are cut into parts, and a task
compares one pair of parts: it multiplies the leading dimensions first, bounds what the
others can still add by the product of the vectors' remaining norms, and goes on only with
pairs that can reach the threshold. What is left is decided by the plain cosine in double
precision. A task returns link counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.llm.common import matrix_rows, matrix_sums, read_table, small_join, stored
from formscout.llm.graph import block_roots, components

THRESHOLD = 0.93
# Vectors in each part of a label.
PART_ROWS = 4096
# Rows compared at once within a pair of parts.
BLOCK_ROWS = 512
# Leading dimensions after which pairs are dropped.
STEPS = (8, 16, 32)
# Room for rounding when a pair is dropped early.
SLACK = 1e-9


def _unit_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors at length 1, without those that have no direction or a missing component."""
    for batch in batches:
        units = []
        for value in batch.column("embedding"):
            vector = value.values.to_numpy(zero_copy_only=False)
            top = np.abs(vector).max() if len(vector) else 0.0
            vector = vector / top if 0 < top < np.inf else None
            units.append(None if vector is None else vector / np.linalg.norm(vector))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("label"), pa.array(units, pa.list_(pa.float64()))],
            ["row", "label", "unit"]).filter(pa.array([u is not None for u in units], pa.bool_()))


def _outer_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = batch.column("unit").value_lengths().to_numpy()
        for size in np.unique(sizes):
            flat = batch.column("unit").filter(pa.array(sizes == size)).flatten().to_numpy().reshape(-1, size)
            totals[size] = totals.get(size, 0) + flat.T @ flat
    yield from matrix_rows(totals)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of unit vectors, orthogonal axes (columns), the one with most of their
    length first. The only data that reaches the caller is one matrix for each length."""
    return {size: np.linalg.eigh(total)[1][:, ::-1] for size, total in matrix_sums(vectors.select("unit"), _outer_sums).items()}


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors (rows) with a cosine of at least ``threshold``."""
    ra, rb = a @ axes, b @ axes
    i = j = sums = None
    done = 0
    for upto in [s for s in STEPS if s < a.shape[1]]:
        rest = (np.sqrt(np.maximum(0, 1 - (r[:, :upto] ** 2).sum(1))) for r in (ra, rb))
        rest_a, rest_b = rest
        if i is None:
            sums = ra[:, :upto] @ rb[:, :upto].T
            i, j = np.nonzero(sums + np.outer(rest_a, rest_b) >= threshold - SLACK)
            sums = sums[i, j]
        elif len(i) * 4 > len(a) * len(b):
            break
        else:
            sums = sums + np.einsum("ij,ij->i", ra[i, done:upto], rb[j, done:upto])
            able = sums + rest_a[i] * rest_b[j] >= threshold - SLACK
            i, j, sums = i[able], j[able], sums[able]
        done = upto
    if i is None or len(i) * 4 > len(a) * len(b):
        return np.nonzero(a @ b.T >= threshold)
    close = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[close], j[close]


def _compare(axes: dict[int, np.ndarray], threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("side", kind="stable")
        unit, ids, side = np.stack(rows["unit"]), rows["row"].to_numpy(), rows["side"].to_numpy()
        n, split = len(ids), int(np.searchsorted(side, side[-1]))
        counts, root = np.zeros(n, np.int64), np.arange(n)
        # A tile of two parts compares one with the other, a tile of one part all within it.
        for x in range(0, split or n, BLOCK_ROWS):
            for y in range(split or x, n, BLOCK_ROWS):
                i, j = close_pairs(unit[x:min(x + BLOCK_ROWS, split or n)], unit[y:y + BLOCK_ROWS], axes[unit.shape[1]], threshold)
                i, j = i + x, j + y
                if x == y:
                    i, j = i[i < j], j[i < j]
                counts += np.bincount(i, minlength=n) + np.bincount(j, minlength=n)
                apart = root[i] != root[j]
                if apart.any():
                    root = block_roots(n, np.r_[np.arange(n), i[apart]], np.r_[root, j[apart]])
        return pd.DataFrame({"row": ids, "links": counts, "root": ids[root]})[counts > 0]
    return compare


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """vec_id, n_links and component_id for every row of ``vectors`` (vec_id, embedding, label).

    Only vectors with equal labels and of equal length are compared; a null label, a null or
    zero vector and one with a null or non-finite component link with nothing. Rows that
    repeat a vec_id are vectors of their own. Other columns are ignored.
    """
    rows = stored(vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    usable = rows.filter("label is not null and embedding is not null").select("row", "label", "embedding")
    usable = stored(usable.mapInArrow(_unit_vectors, usable.withColumnRenamed("embedding", "unit").schema), "unit-vectors")
    usable = usable.withColumn("size", F.size("unit"))
    groups = stored(usable.groupBy("label", "size").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")), "vector-groups")
    tiles = (small_join(usable, groups, ["label", "size"])
             .withColumn("side", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("tile", F.least("side", "other") * F.col("parts") + F.greatest("side", "other")))
    found = stored(tiles.select("label", "size", "tile", "side", "row", "unit").groupBy("label", "size", "tile").applyInPandas(
        _compare(principal_axes(usable), threshold), "row long, links long, root long"), "vector-links")
    counts = found.groupBy("row").agg(F.sum("links").alias("links"))
    linked = components(found.select(F.col("row").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "row")
    linked = stored(rows.select("vec_id", "row").join(linked, "row"), "vector-components")
    first = linked.groupBy("component").agg(F.min("vec_id").alias("first"))
    linked = linked.join(first, "component").select("row", "first")
    return (rows.select("vec_id", "row").join(counts, "row", "left").join(linked, "row", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("first", "vec_id").alias("component_id")))


def vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embedding vectors; the first of each stays."""
    return near_vectors(read_table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
