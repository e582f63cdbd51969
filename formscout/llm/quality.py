"""A quality classifier: regularised quadratic discriminant on document statistics.

Each text becomes a few statistics, transformed to be roughly normal. Either class has its
own mean and covariance, the latter shrunk towards the pooled one and its diagonal. The
difference of the two log densities, from Mahalanobis distances by way of cached Cholesky
factors, is turned into a probability by a logistic curve fitted on the training rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.llm.common import held_out, labelled_sample, raw_texts, read_table, rows_of

# Labelled documents of each class that a fit uses at most.
TRAINING_ROWS = 6_000
# Share of the pooled covariance, and of its diagonal, in each class's covariance.
POOLED, DIAGONAL = 0.1, 0.05
GOOD_FROM = 0.7


def _only(keep) -> bytes:
    """Bytes to delete so that only the ASCII characters with a property stay."""
    return bytes(b for b in range(256) if b > 127 or not keep(chr(b)))


_UPPER, _DIGITS = _only(str.isupper), _only(str.isdigit)
_STOPS = _only(lambda c: c in ".,;:?")
_SYMBOLS = _only(lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:?'\"-()")


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of one text: finite for every text, the empty one included."""
    words = text.split()
    n, size = len(words), len(text)
    letters = size - len(words) + 1
    distinct = set(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, n) if n else np.zeros(1)

    def share(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (max(whole, part) + 0.5)))

    return [
        np.log1p(n), np.log1p(lengths.mean()), np.log1p(lengths.std()),
        share(len(distinct), n), share(len(text.translate(None, _UPPER)), letters),
        share(len(text.translate(None, _SYMBOLS)), n), share(len(text.translate(None, _STOPS)), n),
        share(len(text.translate(None, _DIGITS)), letters), share(len(lines) - len(set(lines)), len(lines)),
        np.log((len(zlib.compress(text, 1)) + 8) / (size + 8)),
    ]


@dataclass(frozen=True)
class Gaussian:
    """One class: its mean, the inverse of its covariance's Cholesky factor, log prior terms."""
    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((x - self.mean) @ self.whiten.T) ** 2).sum(1)


@dataclass(frozen=True)
class Discriminant:
    classes: tuple[Gaussian, Gaussian]
    slope: float
    offset: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of statistics."""
        z = self.slope * _margin(self.classes, x) + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _margin(classes: tuple[Gaussian, Gaussian], x: np.ndarray) -> np.ndarray:
    """Difference of log densities; its root keeps far outliers from ruling the fit."""
    d = classes[1].log_density(x) - classes[0].log_density(x)
    return np.sign(d) * np.sqrt(np.abs(d))


def logistic_fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the offset last and unpenalised."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, penalty), 1e-6]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w = w + step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_discriminant(x: np.ndarray, y: np.ndarray) -> Discriminant | None:
    """Fit on rows of statistics and labels 0 or 1; None if a label has fewer than two rows."""
    if min((y == 0).sum(), (y == 1).sum()) < 2:
        return None
    groups = [x[y == k] for k in (0, 1)]
    covariances = [np.cov(g.T, bias=True) for g in groups]
    pooled = sum(len(g) * c for g, c in zip(groups, covariances)) / len(x)
    classes = []
    for group, covariance in zip(groups, covariances):
        # Few rows lean on the pooled covariance more.
        lean = max(POOLED, min(1.0, 2 * x.shape[1] / len(group)))
        shrunk = (1 - lean) * covariance + lean * pooled
        shrunk = (1 - DIAGONAL) * shrunk + DIAGONAL * np.diag(np.diag(pooled)) + 1e-6 * np.eye(x.shape[1])
        factor = np.linalg.cholesky(shrunk)
        classes.append(Gaussian(group.mean(0), np.linalg.inv(factor), float(-np.log(np.diag(factor)).sum())))
    slope, offset = logistic_fit(_margin(tuple(classes), x)[:, None], y)
    return Discriminant(tuple(classes), float(slope), float(offset))


def _score(model: Discriminant | None):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            x = np.array([statistics(text) for text in raw_texts(batch)])
            scores = np.full(len(x), 0.5) if model is None else model.score(x)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return score


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) teach the classifier, without the held-out fold and with at
    most ``training_rows`` documents of each label. Null texts score as empty ones, repeated
    rows each get their score, and without labels of both kinds every score is 0.5. Other
    columns are ignored.
    """
    sample = labelled_sample(docs, labels, "quality", training_rows)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            x = pa.array([statistics(text) for text in raw_texts(batch)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), x], ["label", "x"])

    rows = sample.mapInArrow(measure, "label int, x array<double>").toPandas()
    model = fit_discriminant(np.stack(rows["x"]), rows["label"].to_numpy()) if len(rows) else None
    return docs.select("doc_id", "text").mapInArrow(
        _score(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
