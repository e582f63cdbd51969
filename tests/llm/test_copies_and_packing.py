"""Near duplicates, vectors, mixing and packing against brute force."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from formscout.llm import embeddings, graph, mixing, near_duplicates, packing


def _smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("limit, value", [("PART_ROWS", 512), ("PART_ROWS", 3), ("PART_SHINGLES", 400)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, limit, value):
    monkeypatch.setattr(near_duplicates, limit, value)
    rng = random.Random(5)
    texts = [None, "", "one two", "One  two", "one two three"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([12, 60, 200]))]
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [(i, j) for i, j in combinations(range(len(texts)), 2)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = _smallest_reachable(range(len(texts)), links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs, 4).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in range(len(texts))}


def test_a_large_group_of_near_copies_moves_a_few_times(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_ROWS", 10)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join([*words[:i], f"changed{i}", *words[i + 1:]]) for i in range(300)]
    # Similar to the others in most words, but to none of them closely enough.
    texts += [" ".join([*words[:250], *(f"{name}{i}" for i in range(40))]) for name in "ab"]
    seen, confirm = spark.sparkContext.accumulator(0), near_duplicates._confirm

    def counted(*args):
        check = confirm(*args)

        def run(rows):
            seen.add(len(rows))
            return check(rows)
        return run

    monkeypatch.setattr(near_duplicates, "_confirm", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: 0 if i < 300 else i for i in range(302)}
    assert seen.value < 4 * len(texts)


def test_texts_that_share_an_id_keep_groups_of_their_own(spark):
    a, b, c = ([f"{name}{i}" for i in range(100)] for name in "abc")
    rows = [(1, a), (1, b), (2, [*a, "more"]), (3, [*b, "more"]), (0, [*b, "most"]), (4, c), (4, c), (None, c)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = sorted((r["doc_id"] if r["doc_id"] is not None else 9, r["component_id"])
                   for r in near_duplicates.near_duplicates(docs).collect())
    assert found == [(0, 0), (1, 0), (1, 1), (2, 1), (3, 0), (4, 4), (4, 4), (9, 4)]


def test_empty_table_has_no_duplicates(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, component_id int")
    assert near_duplicates.first_of_each(docs).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART_ROWS", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 64))
    rows = [(i, (centres[i % 12] + rng.normal(size=64) * 0.27).tolist(), i % 12 % 3) for i in range(150)]
    rows += [(200, None, 1), (201, [0.0] * 64, 1), (202, [float("nan")] * 64, 1), (203, rows[0][1], None), (204, [None] * 64, 1)]
    # Vectors of another length, and rows that repeat an id with other vectors.
    rows += [(300 + i, rng.normal(size=3).tolist(), 1) for i in range(40)] + [(5, rows[7][1], rows[7][2]), (5, None, None), (301, rows[8][1], 1)]
    vectors = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, label int, row int")
    usable = [(at, np.array(v) / np.linalg.norm(v), label) for at, (i, v, label) in enumerate(rows) if not 200 <= i <= 204 and v]
    links = [(a[0], b[0]) for a, b in combinations(usable, 2) if a[2] == b[2] and len(a[1]) == len(b[1]) and a[1] @ b[1] >= 0.93]
    assert any(len(rows[a][1]) == 3 for a, _ in links)
    roots = _smallest_reachable(range(len(rows)), links)
    smallest = {root: min(rows[at][0] for at in roots if roots[at] == root) for root in roots.values()}
    found = sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in embeddings.near_vectors(vectors).collect())
    assert found == sorted((rows[at][0], sum(at in link for link in links), smallest[roots[at]]) for at in roots)
    assert embeddings.near_vectors(vectors.limit(0)).collect() == []


def test_mixture_meets_capped_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "b", "b", "b", "b", "c", None]), "x") for i in range(400)] + [(999, None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    mixed = mixing.mix(docs).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [1, 2, 3, 1]))
    targets, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = left / sum(weights[s] for s in free)
        capped = {s for s in free if share * weights[s] > 3 * sizes[s]}
        for s in capped or free:
            targets[s] = 3.0 * sizes[s] if capped else share * weights[s]
        left -= sum(targets[s] for s in capped)
        free = free - capped if capped else set()
    taken = {}
    for row in mixed:
        words = row["whole"] * row["size"] + row["part"]
        assert words <= 3 * row["size"] and abs(row["target"] - targets[row["source"]]) < 1e-6
        taken[row["source"]] = taken.get(row["source"], 0) + words
    assert len(mixed) == len(rows) and all(abs(taken[s] - targets[s]) <= 2 for s in taken)
    # Columns with the names of the operator's own keep their values, and texts stay whole.
    named = docs.selectExpr("*", "doc_id as size", "text as key", "'x' as words", "1 as part", "doc_id as row")
    copies = mixing.mixed_documents(named).collect()
    texts = {r[0]: r[1] for r in rows}
    assert all(r["text"] == r["key"] == texts[r["doc_id"]] and r["size"] == r["row"] == r["doc_id"] and r["words"] == r["target"] == "x" for r in copies)
    mix_sizes = {s: sum(len(r["text"].split()) for r in copies if r["source"] == s) for s in taken}
    assert all(abs(mix_sizes[s] - targets[s]) <= 30 for s in taken)
    assert sorted(map(str, mixing.mix(docs.repartition(7)).collect())) == sorted(map(str, mixed))
    assert mixing.mix(docs.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_best_fit_matches_a_plain_search(lengths):
    rooms, expected = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in rooms if r >= lengths[i]]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 64) - lengths[i])
    expected = sorted(64 - r for r in rooms)
    bins = packing.best_fit(lengths, 64)
    assert sorted(sum(lengths[i] for i in b) for b in bins) == expected
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))


def test_packed_documents_read_back(spark):
    # Made up for the test: blanks, a special token's name and a text of several windows.
    texts = [None, "", "Hello, wörld <|endoftext|>", "a  b\n\n c " * 900, "x", "x", "日本語 ñ", "a" + " " * 1_200_000 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), with_ids=True).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert [t for p in own for t in p["ids"]] == ids and {p["doc_tokens"] for p in own} == {len(ids)}
        assert all(zlib.crc32(np.array(p["ids"], "<u4").tobytes()) == p["ids_crc32"] for p in own)
    for sequence in {p["sequence_id"] for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 1024


def test_pipeline_keeps_the_columns_of_documents(spark, sf0001):
    docs = columns = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns.columns
    assert corpus_pipeline.run(spark, sf0001).count() > 0
