"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When a single host, domain or
content hash holds a third of all rows, that task does a third of the work. The
salted join finds the hot keys with a partial aggregation (one small row per key),
spreads each hot key's rows of the large side over several buckets at random, and
replicates the other side's rows of that key once per bucket. Cold keys join as
usual, with a single bucket.

The table of hot keys is broadcast; its size is bounded by construction (a key is hot
only when it holds more than ``rows_per_task`` rows, so there are at most
rows / rows_per_task of them) and checked before broadcasting.

Where the other side is a stored table that is often small (units, domains, rules), a
lookup join counts it first. A small one is broadcast: then the large side is neither
shuffled nor read a second time to find its hot keys.

Where both sides repeat a key, as a portal's pages and the units on that portal do, the
result can be far larger than the inputs. A fan-out join spreads the rows of the large side
before they are multiplied, by the number of rows that they will make, and does not move
the rows so made. If the other side is too large to broadcast, only its rows with the few keys that
make most of the result are, and the other keys are joined as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is split so that each bucket holds about this many.
ROWS_PER_TASK = 2_000_000
# The hot-key table is broadcast only up to this many keys.
HOT_KEY_LIMIT = 200_000
# A lookup table is broadcast up to this many rows.
LOOKUP_LIMIT = 500_000


def key_copies(lookup: DataFrame, on: list[str]) -> DataFrame:
    """How many rows of a join a row with each key makes."""
    return lookup.groupBy(*on).agg(F.count(F.lit(1)).alias("__copies"))


def hot_keys(big: DataFrame, on: list[str], rows_per_task: int | None = None,
             copies: DataFrame | None = None) -> DataFrame:
    """Keys of ``big`` holding more than ``rows_per_task`` rows, with their bucket count.

    With ``copies`` (``key_copies`` of the other side) the rows that a join makes count.
    """
    rows_per_task = rows_per_task or ROWS_PER_TASK
    counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("__n"))
    if copies is not None:
        counts = counts.join(copies, on).withColumn("__n", F.col("__n") * F.col("__copies"))
    return counts.filter(F.col("__n") > rows_per_task).select(
        *on, F.ceil(F.col("__n") / F.lit(rows_per_task)).cast("int").alias("__buckets"))


def salted_join(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "inner",
                rows_per_task: int | None = None, seed: int = 17, copies: DataFrame | None = None) -> DataFrame:
    """``big.join(small, on, how)`` with hot keys of ``big`` spread over buckets.

    ``how`` is 'inner' or 'left' (rows of ``big`` are never dropped or repeated by
    the salting itself). Null keys never match, as in a plain equi-join.
    """
    on = [on] if isinstance(on, str) else list(on)
    hot = hot_keys(big, on, rows_per_task, copies).checkpoint(eager=True)
    n_hot = hot.count()
    if n_hot == 0:
        return big.join(small, on, how)
    hot_side = F.broadcast(hot) if n_hot <= HOT_KEY_LIMIT else hot
    salted_big = (big.join(hot_side, on, "left")
                  .withColumn("__salt", F.when(F.col("__buckets").isNull(), F.lit(0))
                              .otherwise(F.floor(F.rand(seed) * F.col("__buckets")).cast("int")))
                  .drop("__buckets"))
    replicated = (small.join(hot_side, on, "left")
                  .withColumn("__salt", F.explode(F.sequence(
                      F.lit(0), F.coalesce(F.col("__buckets"), F.lit(1)) - 1)))
                  .drop("__buckets"))
    return salted_big.join(replicated, [*on, "__salt"], how).drop("__salt")


def lookup_join(big: DataFrame, lookup: DataFrame, on: list[str] | str, how: str = "inner") -> DataFrame:
    """``big.join(lookup, on, how)`` for a ``lookup`` that is cheap to read: broadcast if its
    counted rows stay under the limit, else salted."""
    if lookup.limit(LOOKUP_LIMIT + 1).count() <= LOOKUP_LIMIT:
        return big.join(F.broadcast(lookup), on, how)
    return salted_join(big, lookup, on, how)


def fan_out_join(big: DataFrame, lookup: DataFrame, on: str, together: str | None = None,
                 rows_per_task: int | None = None) -> DataFrame:
    """``big.join(lookup, on)`` in tasks that each make about ``rows_per_task`` rows.

    With ``together``, a column of ``big``, each task holds the rows of few of its values.
    """
    rows_per_task = rows_per_task or ROWS_PER_TASK
    copies = key_copies(lookup, [on])
    if lookup.limit(LOOKUP_LIMIT + 1).count() > LOOKUP_LIMIT:
        busy = F.broadcast(hot_keys(big, [on], rows_per_task, copies).select(on).checkpoint(eager=True))
        shared = lookup.join(busy, on, "left_semi")
        few = shared.limit(LOOKUP_LIMIT + 1).count() <= LOOKUP_LIMIT
        joined = (big.join(busy, on, "left_anti").join(lookup, on) if few
                  else salted_join(big, lookup, on, rows_per_task=rows_per_task, copies=copies))
        joined = joined.hint("rebalance", together) if together else joined
        if not few:
            return joined
        return joined.unionByName(fan_out_join(big.join(busy, on, "left_semi"), shared, on, together, rows_per_task))
    made = big.join(F.broadcast(copies), on)
    slices = F.ceil(F.sum("__copies") / F.lit(rows_per_task)).cast("int").alias("__slices")
    if together is None:
        n_tasks = made.agg(slices).first()["__slices"] or 1
        spread = big.repartition(n_tasks) if n_tasks > 1 else big
    else:
        parts = made.groupBy(together).agg(slices).checkpoint(eager=True)
        n_tasks = parts.agg(F.sum("__slices")).first()[0] or 1
        part = F.pmod(F.xxhash64(*big.columns), F.coalesce("__slices", F.lit(1)))
        spread = (big.join(F.broadcast(parts), together, "left").withColumn("__slices", part)
                  .repartitionByRange(n_tasks, together, "__slices").drop("__slices"))
    return spread.join(F.broadcast(lookup), on)
