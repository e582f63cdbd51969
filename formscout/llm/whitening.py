"""Whitening embedding vectors: decorrelated components of equal variance.

Entries are first put on an integer grid, so that copies of a vector are equal and sums are
exact. Equal vectors are grouped, and everything after works on the distinct ones: the
covariance weighs each by its number of copies (or by one), each is whitened once, and the
result is joined back to the rows. Only sums and one matrix per vector length leave the tasks.

A vector with more than one in ``HOT_SHARE`` of all rows is joined by broadcast, and there
are fewer than ``HOT_SHARE`` of those; the others are joined by a shuffle, in which none of
them is large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.llm.common import matrix_rows, matrix_sums, read_table, stored

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
COMPONENTS = 32
HOT_SHARE = 1000
# Entries this far out, in steps, count as no further.
LARGEST = 2.0**62
# Variance, as a share of the largest, below which a component is only rounding.
NO_VARIANCE = 1e-12

_LONG = 2**63


class Whitener(NamedTuple):
    """What turns a grid vector into its components: row count, exact sums, axes, variances."""
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float


def on_grid(embedding: str = "embedding") -> Column:
    """A vector's entries as whole steps; null if the vector or an entry is null or not finite."""
    values = F.col(embedding).cast("array<double>")
    usable = F.forall(values, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return F.when(usable, F.transform(values, lambda e: F.floor(
        F.greatest(F.least(e * STEPS_PER_UNIT, F.lit(LARGEST)), F.lit(-LARGEST))).cast("long") + OFFSET))


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vectors of one length as a matrix, their weights, and their rows in the batch's order."""
    for batch in batches:
        sizes = batch.column("x").value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            part = batch.take(pa.array(rows))
            yield part.column("x").flatten().to_numpy().reshape(len(rows), size), part.column("weight").to_numpy(), rows


def _exact(x: np.ndarray, factor: int) -> np.ndarray:
    """``x``, as Python integers where its products with ``factor`` could pass 64 bits."""
    return x if max(abs(int(x.min(initial=0))), int(x.max(initial=0))) * factor < _LONG // 4 else x.astype(object)


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for x, weight, _ in _by_length(batches):
        total = int(weight.sum())
        sums = weight @ _exact(x, total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.shape[1]], pa.int32()), pa.array([total]), pa.array([[Decimal(int(s)) for s in sums]], pa.list_(pa.decimal128(38, 0)))],
            ["size", "n", "sums"])


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Distances from the mean; whole steps are subtracted first, so nothing is rounded twice."""
    whole = [s // n for s in sums]
    rest = np.array([(s - n * w) / n for s, w in zip(sums, whole)])
    return (_exact(x, 2) - np.array(whole, object if max(map(abs, whole), default=0) >= _LONG // 4 else np.int64)).astype(np.float64) - rest


def _products(fits: dict[int, tuple[int, list[int]]], axes: dict[int, Whitener] | None = None):
    """Weighted products of all pairs of dimensions, of the vectors or of their components:
    one row of the matrix per output row."""
    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for x, weight, _ in _by_length(batches):
            size = x.shape[1]
            values = centred(x, *fits[size]) if axes is None else components(x, axes[size])
            totals[size] = totals.get(size, 0) + (values * weight[:, None]).T @ values
        yield from matrix_rows(totals)
    return products


def components(x: np.ndarray, fit: Whitener) -> np.ndarray:
    """Grid vectors (rows) along the axes, each axis at variance one; 0 along one without variance."""
    varied = fit.variances > NO_VARIANCE * max(fit.variances.max(initial=0), 0)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, fit.variances, 1)), 0)
    return centred(x, fit.n, fit.sums) @ fit.axes * scale


def fit_whitener(vectors: DataFrame, count: int = COMPONENTS) -> dict[int, Whitener]:
    """A whitener for each length of vectors in ``vectors`` (x, weight)."""
    sums = (vectors.mapInArrow(_sums, "size int, n long, sums array<decimal(38,0)>")
            .select("size", "n", F.posexplode("sums").alias("dimension", "part"))
            .groupBy("size", "dimension").agg(F.sum("n").alias("n"), F.sum("part").alias("total")))
    fits: dict[int, tuple[int, list[int]]] = {}
    for row in sums.orderBy("size", "dimension").collect():
        fits.setdefault(row["size"], (row["n"], []))[1].append(int(row["total"]))
    fitted = {}
    for size, products in matrix_sums(vectors, _products(fits)).items():
        variances, axes = np.linalg.eigh(products / fits[size][0])
        fitted[size] = Whitener(*fits[size], axes[:, ::-1][:, :count], np.maximum(variances[::-1][:count], 0), float(np.trace(products) / fits[size][0]))
    return fitted


def _identity_error(vectors: DataFrame, fitted: dict[int, Whitener]) -> dict[int, float]:
    """How far the components' covariance is from the identity at most, measured on all vectors."""
    errors = {}
    for size, products in matrix_sums(vectors, _products({}, fitted)).items():
        covariance = products / fitted[size].n
        varied = np.diag(covariance) > 0
        errors[size] = float(np.abs(covariance - np.eye(len(covariance)))[np.ix_(varied, varied)].max(initial=0))
    return errors


def _whiten(fitted: dict[int, Whitener]):
    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations, whitened = [None] * batch.num_rows, [None] * batch.num_rows
            for x, _, rows in _by_length([batch]):
                fit = fitted[x.shape[1]]
                steps = _exact(x, 2 * fit.n) * fit.n - np.array(fit.sums, object if max(map(abs, fit.sums)) >= _LONG // 4 else np.int64)
                far = (_exact(steps, int(np.abs(steps).max(initial=0)) * x.shape[1]) ** 2).sum(1)
                for row, deviation, values in zip(rows, far, components(x, fit)):
                    deviations[row], whitened[row] = int(deviation) if deviation < _LONG else None, values
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(deviations, pa.int64()), pa.array(whitened, pa.list_(pa.float64()))],
                [*batch.schema.names, "deviation", "whitened"])
    return whiten


def whiten_vectors(vectors: DataFrame, weigh_copies: bool = True, count: int = COMPONENTS) -> DataFrame:
    """vec_id, n, deviation, whitened, explained and identity_error for the usable rows of
    ``vectors`` (vec_id, embedding).

    ``whitened`` holds up to ``count`` components, the one with most variance first, and
    ``explained`` their shares of all variance. Covariances are over all rows, or with
    ``weigh_copies`` off over the distinct vectors; ``n`` is the number of either.
    ``deviation`` is the squared distance, in steps, of n times the vector from the sum of
    all, null where it passes 64 bits. Rows whose vector is null, empty or has a null or
    non-finite entry are left out. Vectors of different lengths are whitened apart.
    Components without variance are 0. Rows that repeat a vec_id are returned as often, and
    other columns are ignored.
    """
    rows = vectors.select("vec_id", on_grid().alias("x")).filter("size(x) > 0")
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("copies"))
                      .withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")), "whitening-vectors")
    fitted = fit_whitener(distinct.select("x", "weight"), count)
    errors = _identity_error(distinct.select("x", "weight"), fitted)
    once = stored(distinct.mapInArrow(_whiten(fitted), "x array<long>, copies long, weight long, deviation long, whitened array<double>")
                  .drop("weight"), "whitened-vectors")
    facts = vectors.sparkSession.createDataFrame(
        [(size, fit.n, [float(v / fit.total) if fit.total else 0.0 for v in fit.variances], errors[size]) for size, fit in fitted.items()],
        "size int, n long, explained array<double>, identity_error double")
    total = distinct.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    hot, cold = once.filter(F.col("copies") * HOT_SHARE > total).drop("copies"), once.filter(F.col("copies") * HOT_SHARE <= total).drop("copies")
    joined = rows.join(F.broadcast(hot), "x").union(rows.join(F.broadcast(hot.select("x")), "x", "left_anti").join(cold, "x"))
    return (joined.withColumn("size", F.size("x")).join(F.broadcast(facts), "size")
            .select("vec_id", "n", "deviation", "whitened", "explained", "identity_error"))


def component_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of every usable embedding vector, a row for each."""
    found = whiten_vectors(read_table(spark, data_dir, "embeddings"))
    return (found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value.whitened").alias("whitened"),
                    F.col("value.explained").alias("explained"), "identity_error"))
