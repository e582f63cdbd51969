"""Toxic documents, found by a learned lexicon that also matches misspelled terms.

Terms and open stems that labelled documents tie to abuse form a trie. The trie is walked
together with a Levenshtein automaton, so one pass over a word finds every term within one
edit, also at its first letter; the joint states are built when first met and kept. Two
neighbours that changed places are one edit, and so are characters that mask letters. Each
hit weighs what the labels say of its term and kind of spelling, less where the words around it quote or report it, more where
they address someone or hold further hits. A logistic curve turns the sums into a score.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.llm.common import held_out, labelled_sample, read_table, rows_of, strings
from formscout.llm.quality import logistic_fit

# Labelled documents of each class that a fit uses at most.
TRAINING_ROWS = 3_000
TOXIC_FROM = 0.3
# Lexicon entries at most, and toxic training documents that each must occur in.
ENTRIES, SUPPORT = 300, 3
# A term must be this many times as frequent among toxic documents.
LIFT = 6.0
# Shortest term matched with an edit, and lengths of open stems.
FUZZY_LENGTH, STEM_LENGTHS = 5, range(4, 9)
# Smallest word hashes by which texts are compared, and their common share from which they are copies.
SKETCH, COPY_FROM = 32, 0.85
# Characters on either side of a hit that are read as its context.
CONTEXT_CHARS = 40

# Characters that can stand for letters, and words with them inside or at the start.
MASKS = "*@$!"
WORD = re.compile(r"[*@$!]?\w+(?:[*@$!]+\w+)*")
# How a word can match an entry. Edited words are told apart by whether they keep the first
# letter and hold letters only, since ordinary words are found among some of them more often.
EXACT, EDITED, STEM, EDITED_START, DISGUISED = range(5)
# Words that report or discuss what someone said, and words that address someone.
REPORTING = re.compile(r"\b(?:said|says|wrote|called|quoted?|quoting|the words?|the term|sagte|schrieb|dijo|escribió|a dit|a écrit)\b")
ADDRESSING = re.compile(r"\b(?:you|your|you're|ihr|euch|dich|dein|usted|ustedes|tus?|vous|votre|toi)\b")
QUOTES = "\"“”„«»"


@dataclass
class Node:
    """A trie node: the terms that end here, exact or open (matching any continuation)."""
    children: dict[str, Node] = field(default_factory=dict)
    term: str | None = None
    stem: str | None = None


class State:
    """A set of (trie node, edits so far), its steps by character and what it accepts.
    ``swaps`` are nodes reached once the letter beside them follows, which should have come first."""
    __slots__ = ("places", "swaps", "steps", "term", "stem")

    def __init__(self, places: dict[int, tuple[Node, int]], swaps: dict[tuple[int, str], Node]):
        self.places, self.swaps, self.steps = places, swaps, {}
        ends = [(edits, node.term) for node, edits in places.values()
                if node.term and (not edits or len(node.term) >= FUZZY_LENGTH)]
        self.term = min(ends, default=None)
        self.stem = next((node.stem for node, edits in places.values() if node.stem and not edits), None)


class Lexicon:
    """Terms and open stems, searched with at most one edit."""

    def __init__(self, terms: Iterable[str], stems: Iterable[str] = ()):
        self.root = Node()
        for text, kind in [(t, "term") for t in terms] + [(s, "stem") for s in stems]:
            node = self.root
            for c in text:
                node = node.children.setdefault(c, Node())
            setattr(node, kind, text)
        self.start = State({id(self.root): (self.root, 0)}, {})
        self.states: dict[tuple[frozenset, frozenset], State] = {}

    def _step(self, state: State, c: str) -> State:
        places: dict[int, tuple[Node, int]] = {}
        swaps: dict[tuple[int, str], Node] = {}

        def reach(node: Node, edits: int) -> None:
            if edits < places.get(id(node), (node, 2))[1]:
                places[id(node)] = (node, edits)

        for (_, letter), node in state.swaps.items():
            if letter == c:
                reach(node, 1)
        for node, edits in state.places.values():
            if c in node.children:
                reach(node.children[c], edits)
            if not edits:
                reach(node, 1)  # c was put in
            if not edits or c in MASKS:
                for child in node.children.values():
                    reach(child, 1)  # c stands for another letter
            if not edits:
                for letter, child in node.children.items():
                    if c in child.children:
                        reach(child.children[c], 1)  # the letter before c was left out
                        swaps[id(child.children[c]), letter] = child.children[c]  # or comes after it
        key = frozenset((place, edits) for place, (_, edits) in places.items()), frozenset(swaps)
        return self.states.setdefault(key, State(places, swaps))

    def _walk(self, word: str) -> tuple[str, int] | None:
        state, stem = self.start, None
        for c in word:
            following = state.steps.get(c)
            if following is None:
                following = state.steps[c] = self._step(state, c)
            state = following
            if state.stem:
                stem = state.stem
            if not state.places and not state.swaps:
                break
        if state.term and not state.term[0]:
            return state.term[1], EXACT
        if stem:
            return stem, STEM
        # One letter missing at a word's end leaves the term's last node one step ahead.
        near = state.term or min(((1, child.term) for node, edits in state.places.values() if not edits
                                  for child in node.children.values() if child.term and len(child.term) >= FUZZY_LENGTH), default=None)
        if not near:
            return None
        return near[1], DISGUISED if not word.isalpha() else EDITED if word[0] == near[1][0] else EDITED_START

    def find(self, word: str) -> tuple[str, int] | None:
        """(entry, kind of match) of ``word``. A mask at its start can also be a mere mark before it."""
        found = self._walk(word)
        if word[:1] not in tuple(MASKS):
            return found
        bare = self._walk(word[1:])
        return bare if bare and bare[1] in (EXACT, STEM) else found or bare

    def __reduce__(self):
        terms, stems, todo = [], [], [self.root]
        while todo:
            node = todo.pop()
            terms += [node.term] * bool(node.term)
            stems += [node.stem] * bool(node.stem)
            todo += node.children.values()
        return Lexicon, (terms, stems)


def context_factor(text: str, start: int, end: int, hits: int) -> float:
    """How much a hit at text[start:end] counts, given the ``hits`` in its surroundings."""
    before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
    factor = 0.4 if quoted and REPORTING.search(before + after) else 0.7 if quoted else 1.0
    return factor * (1.25 if hits > 1 or ADDRESSING.search(before + after) else 1.0)


def evidence(text: str, lexicon: Lexicon, weights: dict[tuple[str, int], float]) -> list[float]:
    """Total, density and maximum of the weighted hits of one text."""
    text = text.lower()
    words = WORD.findall(text)
    hits = {w: weights.get(found, 0.0) for w in set(words) if (found := lexicon.find(w))}
    hits = {w: weight for w, weight in hits.items() if weight > 0}
    if not hits:
        return [0.0, 0.0, 0.0]
    places = [m for m in re.finditer(r"(?<!\w)(?:%s)(?!\w)" % "|".join(map(re.escape, sorted(hits, key=len, reverse=True))), text)]
    starts = np.array([m.start() for m in places])
    near = np.searchsorted(starts, starts + CONTEXT_CHARS) - np.searchsorted(starts, starts - CONTEXT_CHARS)
    values = [hits[m[0]] * context_factor(text, m.start(), m.end(), k) for m, k in zip(places, near)]
    return [float(np.log1p(sum(values))), float(np.log1p(100 * sum(values) / len(words))), max(values, default=0.0)]


def learn_lexicon(toxic: list[str], clean: list[str]) -> tuple[list[str], list[str]]:
    """Terms and open stems that mark toxic texts, without two that cover each other."""
    def entries(text: str) -> set[str]:
        words = {w.lstrip(MASKS) for w in WORD.findall(text.lower())}
        return {w + " " for w in words if len(w) > 2} | {w[:k] for w in words for k in STEM_LENGTHS if len(w) > k}

    support = Counter()
    for text in toxic:
        support.update(entries(text))
    support = {e: n for e, n in support.items() if n >= SUPPORT}
    against = Counter()
    for text in clean:
        against.update(support.keys() & entries(text))
    scale = LIFT * len(toxic) / max(1, len(clean))
    share = len(toxic) / max(1, len(toxic) + len(clean))

    def surprise(n: int, other: int) -> float:
        """Log-likelihood gain over a word that is as frequent in clean texts."""
        return n * np.log(n / (n + other) / share) + (other * np.log(other / (n + other) / (1 - share)) if other else 0)

    # So many candidates are tried that small gains come about by chance.
    chance = 0.8 * np.log(max(2, len(support)))
    net = {e: n - scale * against[e] for e, n in support.items() if surprise(n, against[e]) > chance}
    chosen: list[str] = []
    for entry in sorted((e for e in net if net[e] > 0), key=lambda e: (-net[e], -len(e), e)):
        if len(chosen) < ENTRIES and not any(entry.startswith(c) or c.startswith(entry) for c in chosen):
            chosen.append(entry)
    return [c[:-1] for c in chosen if c[-1] == " "], [c for c in chosen if c[-1] != " "]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: dict[tuple[str, int], float]
    curve: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        x = np.array([evidence(t, self.lexicon, self.weights) for t in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(x @ self.curve[:-1] + self.curve[-1], -30, 30)))


def without_copies(texts: list[str]) -> list[str]:
    """The first of each group of copies, most near ones included. Only texts that agree in
    their two smallest word hashes are compared."""
    kept, groups = [], defaultdict(list)
    for text in texts:
        hashes = sorted({crc32(w.encode()) for w in WORD.findall(text.lower())})[:SKETCH]
        sketch, group = frozenset(hashes), groups[tuple(hashes[:2])]
        if all(len(sketch & other) < COPY_FROM * max(len(sketch), len(other)) for other in group):
            group.append(sketch)
            kept.append(text)
    return kept


def fit_toxicity(texts: list[str], labels: np.ndarray) -> ToxicityModel | None:
    """Fit on texts with labels 0 or 1; None unless both occur. Most copies, near ones
    included, count once, so that no often copied text puts its own words in the lexicon."""
    toxic, clean = (without_copies([t for t, y in zip(texts, labels) if y == k]) for k in (1, 0))
    if not toxic or not clean:
        return None
    terms, stems = learn_lexicon(toxic, clean)
    lexicon = Lexicon(terms, stems)
    found = [Counter(hit for t in group for hit in {lexicon.find(w) for w in set(WORD.findall(t.lower()))} if hit)
             for group in (clean, toxic)]

    def weight(entry: str, kind: int) -> float:
        return float(np.log((found[1][entry, kind] + 0.5) / (len(toxic) + 1)) - np.log((found[0][entry, kind] + 0.5) / (len(clean) + 1)))

    weights = {(s, STEM): weight(s, STEM) for s in stems} | {(t, EXACT): weight(t, EXACT) for t in terms}
    for t in terms:
        for kind in (EDITED, EDITED_START, DISGUISED):
            # A misspelling that no clean text holds is trusted half as much as its term.
            weights[t, kind] = weight(t, kind) if found[0][t, kind] else max(weight(t, kind), weights[t, EXACT] / 2)
        if found[0][t, EDITED_START] and weights[t, EDITED_START] < np.log(LIFT):
            # Ordinary words, such as "closer" beside "loser", are among them.
            weights[t, EDITED_START] = 0.0
    x = np.array([evidence(t, lexicon, weights) for t in toxic + clean])
    y = np.r_[np.ones(len(toxic)), np.zeros(len(clean))]
    return ToxicityModel(lexicon, weights, logistic_fit(x, y))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """A model from the labelled ``docs`` outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", training_rows).toPandas()
    return fit_toxicity(sample["text"].tolist(), sample["label"].to_numpy())


def _scores(model: ToxicityModel | None, texts: list[str]) -> np.ndarray:
    return np.zeros(len(texts)) if model is None else model.score(texts)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and score (0 to 1, higher: more toxic) for every row of ``docs`` (doc_id, text).

    Null texts score as empty ones, repeated rows each get their score, and without a model
    every score is 0. Other columns are ignored.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model, strings(batch)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel | None, limit: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` (text, ...) that score under ``limit``, with all their columns."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            yield batch.filter(pa.array(_scores(model, strings(batch)) < limit))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train(docs, read_table(spark, data_dir, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
