"""Collocations and benchmark text against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from formscout.llm import collocations, contamination

# Made up for the tests: nulls, blanks, separators alone, repeated rows and clashing columns.
ODD = [(None, None), ("", "en"), (" \t", "en"), ("..;\n!", None), ("Tea, tea tea tea", None), ("Tea, tea tea tea", None)]


def _phrases(rows, least, top):
    """lang, rank, phrase, a, l, r, n, score by counting every phrase of every piece."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    expected = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in candidates.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1)
                  if j - i < len(q) and seen[q[i:j]] == a}
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        expected += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(expected)


@pytest.mark.parametrize("top, block, bits", [(2000, 4_000_000, 28), (7, 50, 28), (7, 4_000_000, 6)])
def test_phrases_match_a_full_count(spark, monkeypatch, top, block, bits):
    monkeypatch.setattr(collocations, "MIN_COUNT", 4)
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    monkeypatch.setattr(collocations, "MOST_FILTER_BITS", bits)
    rng = random.Random(8)
    vocabulary = ["Grüße", "über", *(f"w{i}" for i in range(28))]
    rows = list(ODD)
    for i in range(120):
        words = [vocabulary[int(rng.paretovariate(0.7)) % 30] for _ in range(rng.randrange(40))]
        if i % 3 == 0:
            words[rng.randrange(len(words) + 1):0] = "once upon a midnight dreary while".split()
        rows.append((" ".join(w + rng.choice(["", "", "", "", ",", "."]) for w in words), rng.choice(["en", "en", "fr"])))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, phrase int").repartition(3)
    expected = _phrases(rows, 4, top)
    assert expected and sorted(map(tuple, collocations.mine_phrases(docs, top).collect())) == expected


def test_rare_phrases_are_packed_into_few_rows():
    texts = [np.arange(i * 1000 + 1, (i + 1) * 1000 + 1, dtype=np.uint64).tobytes() for i in range(1000)] + [np.full(9, 7, np.uint64).tobytes()]
    batch = pa.RecordBatch.from_arrays([pa.array([1] * len(texts)), pa.array(texts)], ["lang", "ids"])
    packed = pa.Table.from_batches(collocations._count_hashes(1, 6)([batch]))
    assert packed.num_rows <= 64 * 11 and max(len(h) for h in packed["hashes"].to_pylist()) < 8 * 4000
    frequent = [h for part in range(64) for h in collocations._frequent_hashes(10)(packed.filter(pc.equal(packed["part"], part)))["hash"].to_pylist()]
    assert frequent == collocations._join_word(np.uint64(0), np.array([7], np.uint64)).view(np.int64).tolist()


def test_no_documents_no_phrases(spark):
    docs = spark.createDataFrame(ODD, "text string, lang string")
    assert collocations.mine_phrases(docs).collect() == collocations.mine_phrases(docs.limit(0)).collect() == []


def _hits(text, items, window=10):
    words = [(m[0].translate({i: i + 32 for i in range(65, 91)}), m.span()) for m in re.finditer("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
    inside, found = set(), set()
    for item, question in items:
        wanted = [m[0] for m in re.finditer("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (question or "").translate({i: i + 32 for i in range(65, 91)}))]
        size = min(window, len(wanted))
        for i in range(len(wanted) - size + 1 if wanted else 0):
            for j in range(len(words) - size + 1):
                if [w for w, _ in words[j:j + size]] == wanted[i:i + size]:
                    inside |= set(range(j, j + size))
                    found.add(str(item) if item is not None else "")
    spans = []
    for i in sorted(inside):
        if i - 1 in inside:
            spans[-1] = (spans[-1][0], words[i][1][1])
        else:
            spans.append(words[i][1])
    return len(words), len(inside), sorted(found), spans


@pytest.mark.parametrize("block", [50_000, 20])
def test_benchmark_text_matches_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_PATTERNS", block)
    rng = random.Random(4)
    # Made up for the test: long, short, empty, repeated and nameless items.
    items = [(i, " ".join(rng.choice(["Ünï", "a", "b2", "ça"]) for _ in range(size))) for i, size in enumerate([30, 12, 10, 9, 3, 1])]
    items += [(6, None), (7, " ?! "), (2, items[1][1]), (None, "quite alone"), (8, items[0][1][4:])]
    texts = [None, "", "...", "QUITE-alone", "quite aloney", "x " * 300_000 + "quite   alone"]
    for _ in range(40):
        words = [rng.choice(["Ünï", "A", "b2", "ça", "zz"]) for _ in range(rng.randrange(30))]
        words[rng.randrange(len(words) + 1):0] = rng.choice(items[:2])[1].split()[2:rng.randrange(3, 30)]
        texts.append("".join(w + rng.choice([" ", ", ", "\n", "--"]) for w in words))
    rows = list(enumerate(texts)) + [(3, texts[3])]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = contamination.find_benchmark_text(docs, benchmark).collect()
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"], [tuple(s) for s in r["spans"]]) for r in found)
    assert got == sorted((i, *_hits(text, items)) for i, text in rows)


def test_nothing_to_look_for_or_in(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_benchmark_text(docs, benchmark).first()["n_hit"] == 0
    assert contamination.find_benchmark_text(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
