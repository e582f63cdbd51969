"""Near-duplicate documents: banded MinHash, odd sketches, and a check on full shingle sets.

1. Every document becomes the set of its word shingles. Documents with equal sets are one
   class from here on, so exact copies cost nothing more, however many there are.
2. ``SAMPLES`` MinHash values per class form bands; classes that agree on a whole band share
   a bucket. Folding the samples into a parity bitmap gives the odd sketch, in which a pair's
   differing bits (an XOR and a population count) estimate its similarity.
3. Within buckets the sketches decide who may be similar. Only a spanning set of such pairs
   leaves a task, and its connected components are the coarse groups.
4. Each coarse group gets its full shingle sets, and links are confirmed on them.

Large buckets and groups are cut into parts, so no task holds a whole one. The parts of a bucket
of sketches are compared pair by pair. Full sets are linked within each part first, then one
document stands for all that it is linked with, and only what is still separate after that is
compared across parts. A large group of near copies thus moves a few times, not once per part. With 32 bands of 4, a pair at the threshold of 0.8 is missed
with a probability below 1e-7; the sketch's bound lies five standard errors under it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.llm.common import raw_texts, read_table, rows_of, small_join, stored
from formscout.llm.graph import block_roots, components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SAMPLES, BAND_ROWS = 128, 4
SKETCH_BITS = 512
# Estimated similarity from which a pair is checked on its full sets.
COARSE = 0.6
# Classes in each part of a large bucket or group.
PART_ROWS = 512
# Shingles of each part of a group, which bound the memory of one comparison (8 bytes each).
PART_SHINGLES = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(20).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text's words, A-Z in lower case.
    A text of fewer words has one shingle, all its words; one without words has none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(size, len(ids))
    last = len(ids) - span + 1
    h = np.full(last, span, np.uint64)
    for k in range(span):
        h = _mixed(h + ids[k:k + last])
    return np.unique(h)


def signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[start:start + 1024, None] * _FACTORS).min(0), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap: each (position, value) sample flips one bit."""
    position = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
    bits = np.bincount((_mixed(samples + position) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(bits & 1)


def max_differing_bits(similarity: float) -> int:
    """Differing sketch bits that two sets of this similarity have on average."""
    flips = 2 * SAMPLES * (1 - similarity)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)))


def _band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples.reshape(-1, BAND_ROWS)
    h = np.arange(len(rows), dtype=np.uint64)
    for k in range(BAND_ROWS):
        h = _mixed(h + rows[:, k])
    return h.view(np.int64)


def _describe(size: int, id_type: pa.DataType):
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 2048):
            counts, prints, bands, sketches = [], [], [], []
            for text in raw_texts(batch):
                shingles = shingle_set(text, size)
                counts.append(len(shingles))
                if len(shingles):
                    samples = signature(shingles)
                    prints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    bands.append(_band_keys(samples))
                    sketches.append(odd_sketch(samples).tobytes())
                else:
                    prints.append(None), bands.append(None), sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(id_type), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "print", "bands", "sketch"])
    return describe


def _with_parts(df: DataFrame, key: str, shingles=None) -> DataFrame:
    """Drop groups of one row, and tell every other row in how many parts its group is cut:
    by its rows and, where a column tells them, by its ``shingles``.
    Meant for narrow rows: wide columns are attached to those that remain."""
    load = F.greatest(F.count("*") / PART_ROWS, F.sum(F.lit(0) if shingles is None else shingles) / PART_SHINGLES)
    counts = df.groupBy(key).agg(F.count("*").alias("members"), F.ceil(load).cast("int").alias("parts"))
    return df.join(counts.filter("members > 1").drop("members"), key)


def _in_tiles(df: DataFrame, row: str) -> DataFrame:
    """One copy of each row for every pair of parts (``tile``) that its own part belongs to."""
    side = F.pmod(F.xxhash64(row), F.col("parts")).cast("int")
    return (df.withColumn("side", side)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("tile", F.least("side", "other") * F.col("parts") + F.greatest("side", "other"))
            .drop("parts", "side", "other"))


def _similar_sketches(limit: int):
    """Spanning links of each tile's pairs of sketches that differ in at most ``limit`` bits.
    Rows come sorted by tile; the pairs at each distance in that order are compared at once."""
    def tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            bits = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            keys = np.column_stack([batch.column("bucket").to_numpy(), batch.column("tile").to_numpy()])
            ids = batch.column("head").to_numpy()
            if rest is not None:
                keys, ids, bits = (np.concatenate(x) for x in zip(rest, (keys, ids, bits)))
            cut = np.flatnonzero((keys != keys[-1]).any(1))
            cut = cut[-1] + 1 if len(cut) else 0
            if cut:
                yield keys[:cut], ids[:cut], bits[:cut]
            rest = keys[cut:], ids[cut:], bits[cut:]
        if rest is not None:
            yield rest

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, bits in tiles(batches):
            n = len(ids)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            ends = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
            left, step, root = np.arange(n), 1, np.arange(n)
            while len(left := left[left + step < ends[left]]):
                apart = left[root[left] != root[left + step]]
                near = apart[np.bitwise_count(bits[apart] ^ bits[apart + step]).sum(1) <= limit]
                if len(near):
                    root = block_roots(n, np.r_[np.arange(n), near], np.r_[root, near + step])
                step += 1
            linked = np.flatnonzero(root != np.arange(n))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])
    return link


def _shingles_of(size: int):
    """The shingle set of each class, from the text that has its fingerprint; other texts
    under the same doc_id have none."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            sets = [shingle_set(text, size).tobytes() for text in raw_texts(batch)]
            prints = batch.column("print").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("head", "group", "component", "tiles")),
                 pa.array([s if xxhash.xxh3_128_digest(s) == p else None for s, p in zip(sets, prints)], pa.binary())],
                ["head", "group", "component", "tiles", "shingles"])
    return read


def _confirm(threshold: int, limit: int):
    """One tile's heads, each with one that stands for all it is linked with: those of its
    ``component`` already, and those whose full sets are similar enough."""
    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        ids, sizes = rows["head"].to_numpy(), np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")
        sets, ids, sizes = [sets[i] for i in order], ids[order], sizes[order]
        _, first, known = np.unique(rows["component"].to_numpy()[order], return_index=True, return_inverse=True)
        bits = np.stack([odd_sketch(signature(s)).view(np.uint64) for s in sets]) if len(sets) > 2 else None
        root = first[known]
        for i in range(len(ids) - 1):
            # Larger sets, as long as they can still be similar, that are not linked yet.
            near = np.arange(i + 1, np.searchsorted(sizes, 100 * sizes[i] / threshold, "right"))
            near = near[root[near] != root[i]]
            if bits is not None and len(near):
                near = near[np.bitwise_count(bits[near] ^ bits[i]).sum(1) <= limit]
            if not len(near):
                continue
            others = np.concatenate([sets[j] for j in near])
            at = np.minimum(np.searchsorted(sets[i], others), sizes[i] - 1)
            shared = np.add.reduceat((sets[i][at] == others).astype(np.int64), np.r_[0, np.cumsum(sizes[near])[:-1]])
            for j in near[100 * shared >= threshold * (sizes[near] + sizes[i] - shared)]:
                root[root == root[j]] = root[i]
        return pd.DataFrame({"a": ids, "b": ids[root]})
    return confirm


def _part(key: str = "head"):
    return F.pmod(F.xxhash64(key), F.col("parts")).cast("long")


def _across_parts(groups: DataFrame, linked: DataFrame, compare) -> DataFrame:
    """Links between the parts of large ``groups``, whose parts are ``linked`` (a, b) within.
    ``compare`` returns the links (a, b) in the tiles of the rows that it is given."""
    rows = groups.select("head", "group", "class_id", "print", "n_shingles").join(
        linked.select(F.col("a").alias("head"), F.col("b").alias("component")), "head")
    links = []
    while True:
        # Firsts that fill several parts are compared again, as long as that leaves half of them or fewer.
        firsts = stored(_with_parts(rows.filter("head = component"), "group", F.col("n_shingles")), "near-firsts")
        found = stored(compare(firsts.withColumn("tiles", F.array(_part()))), "near-firsts-linked")
        links.append(found)
        rows = stored(rows.join(found.withColumnsRenamed({"a": "component", "b": "root"}), "component", "left")
                      .withColumn("component", F.coalesce("root", "component")).drop("root"), "near-linked")
        if firsts.filter("parts > 1").isEmpty() or 2 * found.filter("a <> b").count() < found.count():
            break

    # What is linked by now is a component. One that fills a part or more has parts of its own,
    # which need no comparison with each other; the small ones of a group share parts.
    load = F.greatest(F.count("*") / PART_ROWS, F.sum("n_shingles") / PART_SHINGLES)
    sizes = rows.groupBy("group", "component").agg(load.alias("load"))
    several = sizes.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1").select("group")
    owner = F.when(F.col("load") >= 1, F.col("component"))
    sizes = stored(sizes.join(several, "group").withColumns({"alone": owner.isNotNull(), "owner": F.coalesce(owner, F.lit(0))}), "near-separate")
    shelves = sizes.groupBy("group", "alone", "owner").agg(F.ceil(F.sum("load")).alias("parts"))
    parts = shelves.select("group", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda k: F.struct(
        "alone", "owner", k.alias("part")))).alias("own"))
    every = parts.groupBy("group").agg(F.collect_list("own").alias("others"))
    others = F.filter("others", lambda o: ~(o["alone"] & F.col("own.alone") & (o["owner"] == F.col("own.owner"))))
    tiles = parts.join(every, "group").select(
        "group", "own.*", F.transform(others, lambda o: F.xxhash64(F.least("own", o), F.greatest("own", o))).alias("tiles"))
    rows = (rows.join(sizes.select("group", "component", "alone", "owner"), ["group", "component"])
            .join(shelves, ["group", "alone", "owner"]).withColumn("part", _part()).join(tiles, ["group", "alone", "owner", "part"]))
    return reduce(DataFrame.union, links, compare(rows))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links, where two
    documents are linked if their shingle sets have at least this Jaccard similarity
    (in whole hundredths). Null texts and texts without words link with nothing. Rows that
    repeat a doc_id are returned as often, each with the group of its own text. Other
    columns are ignored.
    """
    percent, limit = round(100 * threshold), max_differing_bits(COARSE + threshold - THRESHOLD)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(docs.mapInArrow(
        _describe(shingle_words, pa.int64()),
        "doc_id long, n_shingles long, print binary, bands array<long>, sketch binary"), "near-described")
    # Equal sets have equal bands and sketches, so any row's will do. Classes are linked by a hash
    # of their fingerprint, since texts that share a doc_id belong to different classes.
    classes = stored(described.filter("print is not null").groupBy("print").agg(
        F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")), "near-classes").withColumn("head", F.xxhash64("print"))
    heads = classes.filter("class_id is not null")
    buckets = _with_parts(heads.select("head", F.explode("bands").alias("bucket")), "bucket")
    coarse = (_in_tiles(buckets.join(heads.select("head", "sketch"), "head"), "head")
              .select("bucket", "tile", "head", "sketch").repartition("bucket", "tile")
              .sortWithinPartitions("bucket", "tile").mapInArrow(_similar_sketches(limit), "a long, b long"))
    groups = components(coarse).select(F.col("node").alias("head"), F.col("component").alias("group"))
    groups = stored(_with_parts(groups.join(heads.select("head", "class_id", "print", "n_shingles"), "head"),
                                "group", F.col("n_shingles")), "near-groups")

    def compare(rows: DataFrame) -> DataFrame:
        rows = stored(rows.select("head", "group", "component", "tiles", "class_id", "print"), "near-rows")
        return (small_join(docs.withColumnRenamed("doc_id", "class_id"), rows, "class_id")
                .mapInArrow(_shingles_of(shingle_words), "head long, group long, component long, tiles array<long>, shingles binary")
                .filter("length(shingles) > 0").withColumn("tile", F.explode("tiles")).drop("tiles")
                .groupBy("group", "tile").applyInPandas(_confirm(percent, limit), "a long, b long").distinct())

    links = stored(compare(groups.withColumns({"component": F.col("head"), "tiles": F.array(_part())})), "near-within")
    large = groups.filter("parts > 1")
    if not large.isEmpty():
        links = links.union(_across_parts(large, links, compare))
    linked = stored(components(links).select(F.col("node").alias("head"), "component")
                    .join(heads.select("head", "class_id"), "head"), "near-links")
    smallest = linked.groupBy("component").agg(F.min("class_id").alias("component_id"))
    labels = classes.select("print", "head", "class_id").join(
        linked.join(smallest, "component").select("head", "component_id"), "head", "left").select(
        "print", F.coalesce("component_id", "class_id").alias("component_id"))
    return (described.select("doc_id", "n_shingles", "print").join(labels, "print", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def first_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that nearly copy one with a smaller doc_id, with all
    their columns. Rows are kept or dropped by their doc_id, which names one document."""
    found = near_duplicates(docs, **options).filter("doc_id <> component_id").select("doc_id").distinct()
    return small_join(docs, stored(found, "near-dropped"), "doc_id", "left_anti").select(*docs.columns)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among the documents by shingles of four words; one of each stays."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
