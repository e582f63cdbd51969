"""Mining phrases whose words stand together far more often than chance would have it.

A phrase is cut in two, and its score compares how often it occurs with how often its parts
do; the lowest-scoring cut counts. Cut after any first part, the phrase occurs no more often
than the rest, so no phrase scores above ``1000 * words / count of its first word``. Phrases
are therefore grown from their first words, those with the highest bound first: a prefix gets
another word only if it is frequent enough itself, and first words whose bound is below the
language's last wanted score are never grown. For a grown phrase the cut before its last word
is a closer bound. Phrases with the highest ones are scored in full first, and of the others
only those that can still reach the last wanted score.

Texts are turned once into the hashes of their words, and every step scans those. Most
phrases are rare, so hashes are counted first, packed into few rows, and words are only counted
of phrases whose hash is frequent. Which phrases a scan should look
at is told by a bit filter of bounded size: a wrong yes costs time but no phrase is missed,
and counts come from the words themselves. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formscout.llm.common import raw_texts, read_table, rows_of, small_join, stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# First words are grown in steps, the rarest first; a step ends at this share of them.
STEPS = (0.5, 1.0)
# Words of texts in which a task counts at a time; its memory grows with them.
BLOCK_WORDS = 100_000
# Words of all texts for each part in which hashes are added up.
PART_WORDS = 2_000_000
# A filter has 2 ** bits places: 64 or more for each phrase, but no more than 2 ** 28 (32 MB).
MOST_FILTER_BITS = 28

_ENDS = b".,;:!?\n\v\f\r"
_PIECES = bytes(ord("\n") if b in _ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Columns: the words of a phrase, and the smallest and largest word before and after it.
WORDS = [f"w{k}" for k in range(MAX_WORDS)]
SIDES = ("before_low", "before_high", "after_low", "after_high")


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of each piece of a text, A-Z in lower case."""
    return filter(None, map(bytes.split, text.translate(_PIECES).split(b"\n")))


def word_ids(text: bytes, lang: str) -> np.ndarray:
    """Hashes of a text's words, which differ by language, with a 0 after each piece."""
    seed, ids = xxhash.xxh3_64_intdigest(lang), []
    for words in pieces(text):
        ids += map(xxhash.xxh3_64_intdigest, words, repeat(seed))
        ids.append(0)
    return np.array(ids, np.uint64)


def _language(lang: str) -> int:
    """A number that stands for a language while phrases are counted."""
    return xxhash.xxh3_64_intdigest(lang) >> 1


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows_of(batches):
        names = batch.column("name").to_pylist()
        ids = [word_ids(text, name) for text, name in zip(raw_texts(batch), names)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("name"), pa.array(map(_language, names), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()),
             pa.array([np.count_nonzero(i) for i in ids], pa.int64())], ["name", "lang", "ids", "n"])


def _join_word(h: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer."""
    h = (h + ids) * _FACTOR
    return h ^ (h >> np.uint64(31))


def _places(h: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a hash in a filter of 2 ** size bits."""
    return h >> np.uint64(64 - size), h & np.uint64((1 << size) - 1)


class PhraseFilter(NamedTuple):
    """Says of a phrase's hash whether the phrase may be one of a set."""
    bits: np.ndarray
    size: int

    def holds(self, h: np.ndarray) -> np.ndarray:
        first, second = (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) for at in _places(h, self.size))
        return first & second & np.uint64(1) > 0


def _hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The hashes of phrases given by their hash or by their words."""
    if "hash" in batch.schema.names:
        yield batch.column("hash").to_numpy().view(np.uint64)
        return
    words = batch.column("phrase").value_lengths().to_numpy()
    for count in np.unique(words):
        phrases = batch.column("phrase").filter(pa.array(words == count)).flatten().to_numpy().view(np.uint64)
        h = np.zeros(len(phrases) // count, np.uint64)
        for ids in phrases.reshape(-1, count).T:
            h = _join_word(h, ids)
        yield h


def _set_bits(size: int):
    def set_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << (size - 6), np.uint64)
        for h in chain.from_iterable(map(_hashes, batches)):
            for at in _places(h, size):
                np.bitwise_or.at(bits, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        at = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(bits[at].view(np.int64))], ["at", "bits"])
    return set_bits


def phrase_filter(phrases: DataFrame) -> PhraseFilter:
    """A filter of the stored ``phrases`` (phrase or hash); only its set bits reach the caller."""
    size = min(max(16, (64 * phrases.count()).bit_length()), MOST_FILTER_BITS)
    rows = phrases.select("hash" if "hash" in phrases.columns else "phrase").mapInArrow(_set_bits(size), "at int, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return PhraseFilter(bits, size)


class Block(NamedTuple):
    """Texts one after another: word ids, where each text starts, and its language."""
    ids: np.ndarray
    starts: np.ndarray
    langs: np.ndarray


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    ids, langs, words = [np.zeros(1, np.uint64)], [], 0

    def block():
        return Block(np.concatenate([*ids, np.zeros(MAX_WORDS, np.uint64)]), np.cumsum([1, *map(len, ids[1:-1])]), np.array(langs))

    for batch in rows_of(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("ids").to_pylist()):
            if text:
                ids.append(np.frombuffer(text, np.uint64))
                langs.append(lang)
                words += len(ids[-1])
            if words > BLOCK_WORDS:
                yield block()
                ids, langs, words = ids[:1], [], 0
    if langs:
        yield block()


def _grouped(block: Block, at: np.ndarray, h: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Phrases at positions ``at`` with equal ones side by side: the ordered positions, where
    each phrase's run starts, and the columns lang, words and count. Phrases that differ
    although their hashes agree may come in several runs."""
    at = at[np.argsort(h)]
    new = np.zeros(len(at), bool)
    new[:1] = True
    for k in range(words):
        ids = block.ids[at + k]
        new[1:] |= ids[1:] != ids[:-1]
    runs = np.flatnonzero(new)
    first = at[runs]
    langs = block.langs[np.searchsorted(block.starts, first, "right") - 1]
    columns = [langs, *(block.ids[first + k].view(np.int64) for k in range(words)), np.diff(np.r_[runs, len(at)])]
    return at, runs, [pa.array(c, pa.int64()) for c in columns]


def _find(block: Block, words: int, prefixes: PhraseFilter | None = None, last: PhraseFilter | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of phrases of so many words, if the filters take the words before the last and the last."""
    size = len(block.ids) - MAX_WORDS
    h, able = np.zeros(size, np.uint64), np.ones(size, bool)
    for k in range(words):
        ids = block.ids[k:k + size]
        able &= ids != 0
        if prefixes and k == words - 1:
            able &= prefixes.holds(h)
            able[able] = last.holds(_join_word(np.uint64(0), ids[able]))
        h = _join_word(h, ids)
    at = np.flatnonzero(able)
    return at, h[at]


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.r_[np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]])


def _count_hashes(words: int, part_bits: int, *filters: PhraseFilter):
    """Count the hashes of phrases; those with the same first bits share a row for each block."""
    def count_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            h = np.sort(_find(block, words, *filters)[1])
            runs = _runs(h)
            counts, h = np.diff(np.r_[runs, len(h)]), h[runs]
            parts = (h >> np.uint64(64 - part_bits)).astype(np.int32)
            starts = _runs(parts)
            ends = pa.py_buffer(np.r_[starts, len(h)].astype(np.int32) * 8)
            packed = [pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(values)]) for values in (h, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(parts[starts]), *packed], ["part", "hashes", "counts"])
    return count_hashes


def _frequent_hashes(least: int):
    """The hashes of a part that were counted ``least`` times or more in all blocks."""
    def frequent_hashes(part: pa.Table) -> pa.Table:
        h, counts = (np.frombuffer(b"".join(part[name].to_pylist()), kind) for name, kind in (("hashes", np.uint64), ("counts", np.int64)))
        order = np.argsort(h)
        h = h[order]
        runs = _runs(h)
        return pa.table({"hash": h[runs][np.add.reduceat(counts[order], runs) >= least].view(np.int64)})
    return frequent_hashes


def _count(words: int, wanted: PhraseFilter, *filters: PhraseFilter):
    """Count the wanted phrases of so many words by their words."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            at, h = _find(block, words, *filters)
            taken = wanted.holds(h)
            yield pa.RecordBatch.from_arrays(_grouped(block, at[taken], h[taken], words)[2], ["lang", *WORDS[:words], "count"])
    return count


def _facts(needed: PhraseFilter):
    """Count the needed phrases and tell between which words they stand (0: a piece's end)."""
    def facts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            size = len(block.ids) - MAX_WORDS
            h, able = np.zeros(size, np.uint64), np.ones(size, bool)
            for words in range(1, MAX_WORDS + 1):
                ids = block.ids[words - 1:words - 1 + size]
                able &= ids != 0
                h = _join_word(h, ids)
                at = np.flatnonzero(able & needed.holds(h))
                if len(at):
                    at, runs, (lang, *ids, count) = _grouped(block, at, h[at], words)
                    sides = [side.view(np.int64) for side in (block.ids[at - 1], block.ids[at + words])]
                    none = [pa.array(np.zeros(len(runs), np.int64))] * (MAX_WORDS - words)
                    yield pa.RecordBatch.from_arrays(
                        [lang, *ids, *none, count, *(pa.array(pick.reduceat(side, runs)) for side in sides for pick in (np.minimum, np.maximum))],
                        ["lang", *WORDS, "count", *SIDES])
    return facts


def _longs(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _frequent(texts: DataFrame, part_bits: int, words: int, *filters: PhraseFilter) -> DataFrame:
    """lang, phrase and count of the phrases of so many words that occur ``MIN_COUNT`` times.

    Hashes are added up in 2 ** ``part_bits`` parts."""
    ids, texts = WORDS[:words], texts.select("lang", "ids")
    hashes = stored(texts.mapInArrow(_count_hashes(words, part_bits, *filters), "part int, hashes binary, counts binary")
                    .groupBy("part").applyInArrow(_frequent_hashes(MIN_COUNT), "hash long"), "phrase-hashes")
    return stored(texts.mapInArrow(_count(words, phrase_filter(hashes), *filters), _longs("lang", *ids, "count"))
                  .groupBy("lang", *ids).agg(F.sum("count").alias("count")).filter(F.col("count") >= MIN_COUNT)
                  .select("lang", F.array(*ids).alias("phrase"), "count"), "phrases")


def grow(texts: DataFrame, part_bits: int, first: DataFrame, words: PhraseFilter) -> DataFrame | None:
    """Frequent phrases (lang, phrase, count) of two and more words that start with a word of ``first``."""
    grown, prefixes = None, first
    for size in range(2, MAX_WORDS + 1):
        prefixes = _frequent(texts, part_bits, size, phrase_filter(prefixes), words)
        if prefixes.isEmpty():
            break
        grown = prefixes if grown is None else grown.union(prefixes)
    return grown


SCORE = ("cast(1000 * n as decimal(19, 0)) * cast(a as decimal(19, 0))"
         " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")


def with_bounds(grown: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """``grown`` with the score of each phrase's cut before its last word."""
    size = F.size("phrase")
    parts = words.select("lang", "phrase", "count").union(grown)
    return (small_join(grown.withColumns({"a": F.col("count"), "left": F.slice("phrase", 1, size - 1), "right": F.slice("phrase", size, 1)}),
                       totals.select("lang", "n"), "lang")
            .join(parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(words.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
            .select("lang", "phrase", "count", F.expr(SCORE).alias("bound")))


def last_wanted(found: DataFrame, top: int) -> DataFrame:
    """lang and least: the ``top``-th best score so far, of languages that have so many."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    return stored(found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= top)
                  .groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("least")).filter(F.col("found") == top)
                  .select("lang", "least"), "phrase-settled")


def score(texts: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of those ``phrases`` that are no mere part of a longer one."""
    size = F.size("phrase")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "k", F.slice("phrase", 1, F.col("k")).alias("left"),
        F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"))
    parts = stored(phrases.select("phrase").union(cuts.select("left")).union(cuts.select("right")).distinct(), "phrase-parts")
    facts = stored(
        texts.select("lang", "ids").mapInArrow(_facts(phrase_filter(parts)), _longs("lang", *WORDS, "count", *SIDES))
        .groupBy("lang", *WORDS).agg(F.sum("count").alias("count"), *[(F.min if "low" in side else F.max)(side).alias(side) for side in SIDES])
        .filter(F.col("count") >= MIN_COUNT).select("lang", F.array_remove(F.array(*WORDS), 0).alias("phrase"), "count", *SIDES), "phrase-facts")
    # Always between the same words: then a longer phrase occurs as often.
    inside = (size < MAX_WORDS) & (((F.col("before_low") == F.col("before_high")) & (F.col("before_low") != 0))
                                   | ((F.col("after_low") == F.col("after_high")) & (F.col("after_low") != 0)))
    whole = facts.filter(~inside).select("lang", "phrase")
    return (small_join(cuts.join(whole, ["lang", "phrase"]), totals, "lang")
            .join(facts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(facts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr(SCORE)).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _texts_of(words: PhraseFilter):
    """The spelling of the words that the filter takes."""
    def texts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            seen: dict[str, set[bytes]] = {}
            for text, name in zip(raw_texts(batch), batch.column("name").to_pylist()):
                seen.setdefault(name, set()).update(word for piece in pieces(text) for word in piece)
            for name, found in seen.items():
                found, seed = list(found), xxhash.xxh3_64_intdigest(name)
                ids = np.fromiter(map(xxhash.xxh3_64_intdigest, found, repeat(seed)), np.uint64, len(found))
                taken = np.flatnonzero(words.holds(_join_word(np.uint64(0), ids)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[taken].view(np.int64)), pa.array([found[i].decode() for i in taken], pa.string())], ["id", "word"])
    return texts_of


def mine_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` best phrases.

    ``a`` is how often the phrase occurs in ``docs`` (text, lang), ``l`` and ``r`` how often
    the parts of its lowest-scoring cut do, and ``n`` the language's words. A phrase has 2 to
    ``MAX_WORDS`` words within a piece of text and occurs ``MIN_COUNT`` times or more; one
    that only occurs inside a longer one is left out. Equal scores are ordered by ``a`` and
    then by the phrase. Null and empty texts have no words, a null language is ``und``,
    repeated rows count as often, and other columns are ignored.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("name"))
    texts = stored(docs.mapInArrow(_encode, "name string, lang long, ids binary, n long"), "phrase-words")
    totals = stored(texts.groupBy("lang", "name").agg(F.sum("n").alias("n")), "phrase-totals")
    part_bits = max(6, ((totals.agg(F.sum("n")).first()[0] or 0) // PART_WORDS).bit_length())
    words = _frequent(texts, part_bits, 1)
    frequent = phrase_filter(words)
    limits = stored(words.groupBy("lang").agg(F.percentile_approx("count", list(STEPS), 1000).alias("limits")), "phrase-steps")
    open_words = small_join(small_join(words, limits, "lang"), totals, "lang").withColumn("bound", F.expr("1000 * n div count"))
    found, settled = None, None
    for step in range(len(STEPS)):
        first = open_words.filter(F.col("count") <= F.col("limits")[step])
        if step:
            first = first.filter(F.col("count") > F.col("limits")[step - 1])
            if settled is not None:
                first = small_join(first, settled, "lang", "left").filter("least is null or bound >= least")
        grown = grow(texts, part_bits, stored(first.select("phrase"), "phrase-starts"), frequent)
        if grown is None:
            continue
        waiting = stored(with_bounds(grown, words, totals), "phrase-bounds")
        best = Window.partitionBy("lang").orderBy(F.desc("bound"), "phrase")
        placed = waiting.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= 2 * top)
        chosen = first = stored(placed.select("lang", "phrase", "count"), "phrases-first")
        while not chosen.isEmpty():
            scored = stored(score(texts, chosen, totals), "phrase-scores")
            # A filter's wrong yes can let a phrase grow in two steps.
            found = scored if found is None else found.union(scored).distinct()
            settled = last_wanted(found, top)
            if chosen is not first:
                break
            rest = small_join(waiting, settled, "lang", "left").filter("least is null or bound >= least")
            chosen = stored(rest.join(first, ["lang", "phrase"], "left_anti").select("lang", "phrase", "count"), "phrases-rest")
    if found is None:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    ties = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    found = stored(found.withColumn("place", F.rank().over(ties)).filter(F.col("place") <= top).drop("place"), "phrase-best")
    spelled = found.select("lang", "phrase", F.posexplode("phrase").alias("at", "id"))
    needed = phrase_filter(stored(spelled.select(F.array("id").alias("phrase")).distinct(), "phrase-spellings"))
    spelling = docs.mapInArrow(_texts_of(needed), "id long, word string").groupBy("id").agg(F.min("word").alias("word"))
    spelled = (spelled.join(spelling, "id").groupBy("lang", "phrase")
               .agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("text")))
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    best = found.join(spelled, ["lang", "phrase"]).withColumn("rank", F.row_number().over(final).cast("long")).filter(F.col("rank") <= top)
    return (small_join(best, totals.select("lang", "name"), "lang")
            .select(F.col("name").alias("lang"), "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that stand out most in each language of the stored documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
