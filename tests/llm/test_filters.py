"""Quality, toxicity, licenses, URLs and articles on small rows and on held-out labels."""

import math
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formscout.llm import html, licenses, quality, quality_rules, toxicity, urls
from formscout.llm.common import held_out, read_table

DOCS = "doc_id long, text string, lang string, source string, score int"
# Made up for the tests: nulls, blanks, one very long text, repeated and clashing values.
ODD = [(1, None, None, None, 0), (2, "", "en", "a", 0), (3, " \n\t", "en", "a", 0), (4, "word " * 300_000 + " " * 1_200_000, "en", "b", 0),
       (5, "same", "en", "a", 1), (5, "same", "en", "a", 1), (6, "été ñ 漢字 \x00", None, "b", None)]


def _auc(scores, labels):
    ranks = scores.rank()
    n1 = labels.sum()
    return (ranks[labels == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * (len(labels) - n1))


@pytest.mark.parametrize("report, label, least", [(quality.quality_report, "quality", 0.98), (toxicity.toxicity_report, "toxic", 0.9)])
def test_scores_separate_held_out_labels(spark, report, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = report(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").filter("held_out").toPandas()
    assert _auc(rows["score"], rows[label]) > least and rows["score"].between(0, 1).all()


def test_odd_rows_are_scored_as_often_as_given(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, labels).count() == len(ODD)
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels)).count() == len(ODD)
    assert toxicity.without_toxic(docs, None).collect() == docs.collect()
    assert licenses.scan_licenses(docs).count() == len(ODD)
    assert quality_rules.passing(docs).columns == docs.columns
    for operator in (lambda d: quality.score_quality(d, labels), licenses.scan_licenses, quality_rules.passing):
        assert operator(docs.limit(0)).count() == 0


def test_lexicon_finds_terms_within_one_edit():
    terms = ["idiot", "scum", "moron"]
    lexicon = toxicity.Lexicon(terms, ["stup"])

    def distance(a, b):
        row, last = list(range(len(b) + 1)), []
        for i, x in enumerate(a, 1):
            row, last, older = [i], row, last
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
                if i > 1 and j > 1 and x == b[j - 2] and a[i - 2] == y:
                    row[j] = min(row[j], older[j - 2] + 1)
        return row[-1]

    letters = "idotmrnscux"
    words = {t[:i] + c + t[i + k:] for t in terms for i in range(len(t) + 1) for c in ("", *letters) for k in (0, 1, 2)}
    words |= {w[:i] + w[i:i + 2][::-1] + w[i + 2:] for w in (*terms, "idio", "idiots", "moran") for i in range(len(w) - 1)}
    for word in words:
        near = [t for t in terms if distance(word, t) <= (len(t) >= 5)]
        assert bool(lexicon.find(word)) == bool(near), word
    assert lexicon.find("stupid") == ("stup", 2) and lexicon.find("idiot") == ("idiot", 0)


def test_disguised_abuse_is_found():
    # Made up for the test: texts of invented words, some of them with an insult.
    texts = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(60)]
    toxic = [f"{t} {insult}" for t, insult in zip(texts, ["idiot", "asshole", "loser"] * 10)]
    clean = [f"{t} closer" for t in texts[30:]]
    model = toxicity.fit_toxicity(clean + toxic, np.array([0] * len(clean) + [1] * len(toxic)))
    plain, ordinary, *others = model.score([f"my neighbour has one {w} here" for w in (
        "horse", "closer", "1diot", "idoit", "id**t", "diot", "*idiot*", "@idiot", "@sshole", "a$$hole", "l0ser")])
    assert plain == ordinary < toxicity.TOXIC_FROM < min(others)


def test_only_copies_are_left_out_of_a_fit():
    # Made up for the test: texts that share their common words, and near copies of one.
    common = " ".join(f"common{i}" for i in range(200))
    texts = [f"{common} " + " ".join(f"w{i}x{j}" for j in range(200)) for i in range(30)]
    assert toxicity.without_copies(texts + [f"{t} more" for t in texts] + ["", " "]) == [*texts, ""]


def test_quoted_abuse_counts_less():
    plain, quoted = "xx such an idiot xx", 'he wrote "an idiot" once'
    factors = [toxicity.context_factor(t, t.index("idiot"), t.index("idiot") + 5, 1) for t in (plain, quoted)]
    assert factors[1] < factors[0]


WORDS = st.lists(st.sampled_from("mit license apache general public licence xmit of".split()), max_size=14)


@settings(max_examples=200, deadline=None)
@given(WORDS)
def test_every_exact_notice_is_found(words):
    notices = [licenses._notice(p, label, True) for p, label in licenses.BASE_NOTICES.items()]
    text = b" %s " % " ".join(words).encode()
    found = {(n.phrase.decode(), text.count(b" ", 0, start) - 1) for n, start, _, edits in licenses.find_notices(text, notices) if not edits}
    expected = {(p, i) for p in licenses.BASE_NOTICES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()}
    assert found == expected


@pytest.mark.parametrize("text, labels", [
    ("an IT license", []), ("the bit license", []), ("a bed license", []), ("with license", []),
    ("MIT licence", ["mit"]), ("an mit-licensed tool", ["mit"]), ("the BSD licens", ["bsd"]), ("apachee license", ["apache"]),
])
def test_short_names_must_stand_unchanged(spark, text, labels):
    match = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["matches"]
    assert [m["label"] for m in match] == labels


def test_text_of_many_notices_keeps_every_place(spark):
    docs = spark.createDataFrame([(1, "mit license mitt licence " * 20000)], "doc_id long, text string")
    exact = [m["first_word"] for m in licenses.scan_licenses(docs).first()["matches"] if not m["edits"]]
    assert exact == list(range(0, 80000, 4))


def test_misspelled_notice_is_reported_with_its_span(spark):
    docs = spark.createDataFrame([(1, "Under the GENERAL publik License, v2")], "doc_id long, text string")
    match = licenses.scan_licenses(docs).first()["matches"][0]
    assert (match["label"], match["first_word"], match["words"], match["edits"]) == ("gpl", 2, 3, 1)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=60), st.integers(2, 8))
def test_repeated_words_match_brute_force(words, window):
    runs = Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    inside = {i + k for i in range(len(words) - window + 1) if runs[tuple(words[i:i + window])] > 1 for k in range(window)}
    assert quality_rules.repeated_words([w.encode() for w in words], window) == len(inside)


def test_text_counts():
    text = "Ünï # a|b\nx y\n\nx y\n \nx y"
    assert quality_rules.text_counts(text.encode()) == (9, 13, 2, 2, 0)


def test_rules_keep_good_documents(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    rows = quality_rules.rule_report(spark, sf001).join(labels, "doc_id").toPandas()
    plain = rows[~rows["base_failed"]]
    assert plain[plain["quality"] == 1]["kept"].mean() > 0.97 and plain[plain["quality"] == 0]["kept"].mean() < 0.6


def test_url_parts_and_longest_rule(spark):
    cases = {"http://www.Example.com/en/x?q#f": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
             "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
             "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://x.net/fr/1": ("x.net", "/fr/1", "net/fr/", "block"), "http://x.com": ("x.com", "", None, None),
             "no scheme/en/": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"] if r["rule"] or not r["host"] else None)
             for r in urls.filter_urls(pages).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())
    assert urls.filter_urls(pages.limit(0)).count() == 0


def test_character_models_follow_their_definition(spark):
    rows = [("^^^ab", True), ("^^^ab", True), ("^^^ac", False), ("^^^bc", False)]
    model = {r["gram"]: r["gain"] for r in urls.fit(spark.createDataFrame(rows, "spelling string, blocked boolean")).collect()}

    def probability(gram, blocked):
        grams = [s[i:i + urls.ORDER] for s, b in rows if b == blocked for i in range(len(s) - urls.ORDER + 1)]
        p = 1 / (len(urls.ALPHABET) + 2)
        for size in range(1, urls.ORDER + 1):
            ending = gram[-size:]
            seen = sum(g.endswith(ending) for g in grams)
            total = sum(g[-size:-1] == ending[:-1] if size > 1 else True for g in grams)
            p = (seen + urls.BACKOFF * p) / (total + urls.BACKOFF)
        return p

    for gram, gain in model.items():
        assert math.isclose(gain, math.log(probability(gram, True) / probability(gram, False)), abs_tol=1e-9)


def test_numbered_urls_all_count(spark):
    # Made up for the test: two spellings of ruled URLs, one of them shared by many URLs.
    spellings = spark.createDataFrame([("^^^ab", True, 3), ("^^^ac", False, 1)], "spelling string, blocked boolean, urls long")
    single = spark.createDataFrame([("^^^ab", True)] * 3 + [("^^^ac", False)], "spelling string, blocked boolean")
    assert sorted(urls.fit(spellings, "urls").collect()) == sorted(urls.fit(single).collect())
    scores = spark.createDataFrame([(0.5, 98), (0.7, 1), (0.9, 1)], "score double, urls long")
    assert [urls.margin(scores, share) for share in (0.0, 0.01, 0.02)] == [0.9, 0.7, 0.5]

    def score(numbered):
        found = [f"http://a.net/es/news/{i}" for i in range(numbered)] + [f"http://a.com/{w}/news" for w in "abcdefgh"]
        pages = spark.createDataFrame(list(enumerate([*found, "http://b.org/es/news/1"])), "page_id long, url string")
        return urls.filter_urls(pages).filter("host = 'b.org'").first()["score"]

    assert score(1) != score(40)


def test_article_without_page_furniture():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie notice">We use cookies, many, many, many of them, on this page.</div>
    <article><header><h1>Title &amp; more</h1></header><p>One,   two,<b> three</b>.<p>Short.<div class="advert">Buy</div>
    <ul><li>Item<li>Next</ul><form>Name <input></form><script>var a = "<p>no</p>";</script></article>
    <div id="comments"><p>First, I say, first of all, this is long, very long, and wordy.</p></div><aside>Side</aside><footer>End</footer>"""
    assert html.main_text(page) == "Title & more\nOne, two, three.\nShort.\nItem\nNext"
    assert html.main_text("") == "" and html.main_text("<p>a") == "a" and html.main_text("<" * 50) != "x"
    assert html.main_text("<div>" * 20_000 + "deep") == "deep"


@pytest.mark.parametrize("start, end", [
    ('<form id="aspnetForm" action="./">', "</form>"), ('<div class="container no-sidebar">', "</div>"),
    ('<div class="post has-comments">', "</div>"), ('<div class="sidebar-left">', "</div>"),
    ('<form><div class="page sidebar-left"><div id="with-ads">', "</div></div></form>"), ("<div>", "</div>")])
def test_article_inside_a_wrapper_named_like_furniture(start, end):
    # Made up for the test: comments that are longer than the article, in one piece and one by one.
    article = "<h1>Title</h1><p>One, two, three, and more.</p><p>Four, five, six, and more.</p>"
    menu, form = '<div class="menu"><a href="/">Home</a></div>', "<form>Your name <input></form>"
    long = "<p>First, I say, first of all, this is long, very long, and wordy.</p>"
    for comments in (f'<div id="comments">{long * 5}</div>', f'<div id="comments">{f"<div class=comment>{long}</div>" * 5}</div>'):
        for page in (menu + start + article + form + comments + end, menu + start + article + form + end + comments):
            assert html.main_text(page) == "Title\nOne, two, three, and more.\nFour, five, six, and more."


def test_every_block_of_an_article_is_kept():
    # Made up for the test: blocks as page builders wrap them, and a short last paragraph.
    texts = [f"Block {i}, a text, with some words." for i in range(3)]
    blocks = "".join(f'<div class="elementor-element elementor-widget"><div class="elementor-widget-container"><p>{t}</p></div></div>' for t in texts)
    for start, end in (("<div>", "</div>"), ("<article>", "</article>"), ("", "")):
        assert html.main_text(f'{start}<div class="elementor-widget-wrap">{blocks}</div>{end}') == "\n".join(texts)
    long = "A long text, with commas, and more of them. " * 30
    page = f'<div class="widget"><a href="/">Home</a></div><div><section><p>{long}</p></section><div><p>Short end.</p></div></div>'
    assert html.main_text(page) == f"{long.strip()}\nShort end."
    assert html.main_text("<p>super<wbr>long words<br>here") == "superlong words here"


def test_deeply_nested_pages_end():
    for piece in ("<b><h1>", "<b>x<h1>y", "<li><b>"):
        start = time.process_time()
        html.main_text(piece * (1_000_000 // len(piece)))
        assert time.process_time() - start < 60


def test_stored_articles_are_returned_whole(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in read_table(spark, sf001, "pages").collect()}
    for row in html.article_texts(spark, sf001).collect():
        inside = re.search(r"<article>(.*?)(?:</article>|$)", pages[row["page_id"]], re.S)[1]
        plain = re.sub(r"<[^>]+>", " ", inside).replace("&amp;", "&").replace("&quot;", '"')
        assert row["text"].split() == plain.split() and row["n_chars"] == len(row["text"])


def test_statistics_are_finite_for_any_text():
    for text in (b"", b" ", b"a", b"\xff" * 10, b"a " * 100_000):
        assert np.isfinite(quality.statistics(text)).all()


def test_held_out_fold(spark):
    from zlib import crc32
    rows = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", held_out().alias("out")).collect()
    assert all(r["out"] == (crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
