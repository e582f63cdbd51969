"""Mixing sources to target weights by capped water-filling.

Sources share the size of the whole corpus by weight, but none is repeated more than
``max_epochs`` times; what a capped source cannot take goes to the others by weight, until
no target is above its cap. A target of 2.4 times a source's size takes every document
twice, and 0.4 of the words once more: documents in the order of a seeded hash. The report
counts the last of them in part, so that the words taken meet the target; the mix itself
takes it whole or not at all.

Everything is DataFrame expressions. Documents are never shuffled: the decision for a row
depends on its own hash and on one row of its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formscout.llm.common import read_table, small_join, stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
# A source is cut into 2 ** RANGE_BITS hash ranges to find the document that fills its target.
RANGE_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ticket(seed: int) -> Column:
    """The row's place in its source's seeded order; equal rows have equal places."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def fill_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Targets of sources from (source, source_size), one row each; adds weight and target.

    Weights repeat over the sources in code-point order, a null source last. With the
    sources ordered by cap / weight, the capped ones come first and the others share by
    weight what those leave. That share per weight grows with every source that is rightly
    capped and falls with every other, so its maximum ends the redistribution.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", "weight", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _edges(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the ticket at which the last, partial repetition ends, and the words that
    the rows with exactly that ticket still take between them."""
    ranged = rows.withColumns({"range": F.shiftright("ticket", 64 - RANGE_BITS), "known": F.col("source").isNotNull(),
                               "key": F.coalesce("source", F.lit(""))})
    by_range = ranged.groupBy("key", "known", "range").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("key", "known").orderBy("range")
    last = (small_join(by_range, targets, ["key", "known"])
            .withColumn("upto", F.sum("words").over(upto))
            .filter((F.col("upto") > F.col("part")) & (F.col("upto") - F.col("words") <= F.col("part")))
            .select("key", "known", "range", (F.col("part") - F.col("upto") + F.col("words")).alias("left")))
    inside = Window.partitionBy("key", "known").orderBy("ticket")
    return (small_join(ranged, stored(last, "mixing-ranges"), ["key", "known", "range"])
            .groupBy("key", "known", "ticket", "left").agg(F.sum("size").alias("words"), F.count("*").alias("equal"))
            .withColumn("upto", F.sum("words").over(inside))
            .filter((F.col("upto") > F.col("left")) & (F.col("upto") - F.col("words") <= F.col("left")))
            .select("key", "known", F.col("ticket").alias("edge"),
                    F.floor((F.col("left") - F.col("upto") + F.col("words")) / F.col("equal")).alias("edge_words")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
        seed: int = 11) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with size, source_size, target, whole and part.

    ``whole`` is how often the mix takes the document in full, ``part`` the leading words it
    takes once more. Null and empty texts have size 0 and take nothing; a null source is a
    source of its own; equal rows are treated alike. Columns of ``docs`` named like an added
    one are replaced. An empty table gives an empty result.
    """
    added = ("size", "source_size", "target", "whole", "part")
    rows = stored(docs.select("source", word_count().alias("size"), _ticket(seed).alias("ticket")), "mixing-sizes")
    targets = fill_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # Rounding first keeps a target that is a whole number of epochs from losing one.
    epochs = F.floor(F.round(epochs, 9)).cast("long")
    targets = stored(targets.select(
        F.coalesce("source", F.lit("")).alias("key"), F.col("source").isNotNull().alias("known"), "source_size", "target",
        epochs.alias("epochs"), F.greatest(F.round(F.col("target") - epochs * F.col("source_size")), F.lit(0.0))
        .cast("long").alias("part")), "mixing-targets")
    edges = stored(_edges(rows, targets.select("key", "known", "part")), "mixing-edges")
    plan = stored(small_join(targets.drop("part"), edges, ["key", "known"], "left"), "mixing-plan")
    joined = small_join(
        docs.drop(*added).withColumns({
            "key": F.coalesce("source", F.lit("")), "known": F.col("source").isNotNull(), "size": word_count(),
            "ticket": _ticket(seed)}), plan, ["key", "known"])
    again = F.when(F.col("ticket") < F.col("edge"), F.col("size")).when(
        F.col("ticket") == F.col("edge"), F.least("edge_words", "size")).otherwise(F.lit(0))
    return (joined.withColumn("whole", F.when(F.col("size") > 0, F.col("epochs")).otherwise(F.lit(0)))
            .withColumn("part", again.cast("long"))
            .withColumns({"whole": F.col("whole") + (F.col("part") == F.col("size")).cast("long") * (F.col("size") > 0).cast("long"),
                          "part": F.when(F.col("part") < F.col("size"), F.col("part")).otherwise(F.lit(0))})
            .select(*[c for c in docs.columns if c not in added], *added))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each repetition, with all its columns.

    Documents are taken whole. The one that a source's target ends in is taken once more if
    that comes nearer to the target than leaving it out.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    mixed = mix(docs.select(rest.alias("row"), "doc_id", "text", "source"), **options)
    times = F.col("whole") + ((F.col("part") > 0) & (2 * F.col("part") >= F.col("size"))).cast("long")
    return (mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))
