"""Jobs that follow links and search results, against step-by-step versions and small rows."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formscout.functions.text import coverage_period
from formscout.operators import search as S
from formscout.plans import search
from formscout.schemas import  SEARCH_RESPONSES, UNITS
from formscout.sources.state import latest_snapshot
from formscout.sources.tables import Tables

RULES = "host string, path_prefix string, allow boolean"


def unit(unit_id, start_url, match_count=None, is_scraped=True):
    values = {"unit_id": unit_id, "start_url": start_url, "match_count": match_count, "is_scraped": is_scraped}
    return tuple(values.get(f.name) for f in UNITS.fields)


def page(url, body=b"", kind="text/html", status=200, **headers):
    return (url, 1, status, {"content-type": kind, **headers}, body, None, None)


def separated_one_by_one(units, candidates):
    """The same choices made in a plain loop over all candidates."""
    newest = {}
    for c in candidates:
        key = (c["unit_id"], c["rank"])
        if key not in newest or c["searched_at"] > newest[key][0]:
            newest[key] = (c["searched_at"], c["start_url"])
    links = defaultdict(dict)
    for (unit_id, rank), (_, link) in sorted(newest.items(), key=lambda x: x[0]):
        if link is not None:
            links[unit_id].setdefault(link, rank)
    groups = defaultdict(list)
    for u in units:
        if u["start_url"] is not None and (u["match_count"] or 0) > 0:
            groups[u["start_url"]].append(u["unit_id"])
    groups = {url: ids for url, ids in groups.items() if len(ids) > 1}
    result, movers = {}, {}
    for url, ids in groups.items():
        keeper = min(ids, key=lambda i: (links[i].get(url, 10**9), i))
        result[keeper] = (url, "kept", url, None)
        movers.update({i: url for i in ids if i != keeper})
    taken = {u["start_url"] for u in units}
    for rank, unit_id, link in sorted((r, i, link) for i in movers for link, r in links[i].items()):
        if unit_id not in result and link not in taken:
            result[unit_id] = (movers[unit_id], "moved", link, rank)
            taken.add(link)
    return result | {i: (url, "stuck", url, None) for i, url in movers.items() if i not in result}


def as_result(df):
    rows = df.collect()
    result = {r["unit_id"]: (r["start_url"], r["change"], r["new_start_url"], r["rank"]) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shared_urls_are_separated_as_in_a_loop(spark, folder, request, tmp_path):
    data_dir, out = request.getfixturevalue(folder), str(tmp_path / "separate")
    t = Tables(spark, data_dir)
    found = as_result(search.separate_shared_urls(spark, data_dir, out_dir=out))
    assert found == separated_one_by_one(t.unit_state.collect(), S.rank_search_results(t.search_responses).collect())
    before = {r["unit_id"]: r for r in t.unit_state.collect()}
    for r in latest_snapshot(spark, f"{out}/units", UNITS).collect():
        if found.get(r["unit_id"], ("", ""))[1] == "moved":
            assert (r["start_url"], r["is_scraped"]) == (found[r["unit_id"]][2], False)
            assert (r["page_count"], r["document_count"], r["match_count"]) == (0, 0, 0)
        else:
            assert r == before[r["unit_id"]]


def test_units_that_want_the_same_links_are_separated_as_in_a_loop(spark):
    units = [unit(f"u{i:02d}", f"http://shared{i % 3}.test/", 1) for i in range(24)] + [unit("v", "http://l3.test/", 5)]
    day = dt.datetime(2021, 5, 1)
    calls = []
    for i in range(24):
        for later in (0, 1):
            links = [f"http://l{(i * k + later) % 11}.test/" for k in range(1, 5)] + [f"http://shared{i % 3}.test/", None][:i % 3]
            payload = json.dumps({"items": [{"link": link} for link in links]})
            calls.append((f"u{i:02d}", payload, None, day + dt.timedelta(days=later)))
    units = spark.createDataFrame(units, UNITS)
    candidates = S.rank_search_results(spark.createDataFrame(calls, SEARCH_RESPONSES))
    found = as_result(S.separate_shared_urls(units, candidates))
    assert found == separated_one_by_one(units.collect(), candidates.collect())
    assert {change for _, change, _, _ in found.values()} == {"kept", "moved", "stuck"}


def test_coverage_periods(spark):
    day = dt.date
    # Made-up page texts.
    texts = {
        "Coverage Period: 1/1/2021 - 12/31/2021": (day(2021, 1, 1), day(2021, 12, 31)),
        "COVERAGE PERIOD 07/01/2021–06/30/2022 and so on": (day(2021, 7, 1), day(2022, 6, 30)),
        "coverage period :\n1/1/2021\t-\n2/1/2021": (day(2021, 1, 1), day(2021, 2, 1)),
        "Coverage period: 2/30/2021 - 12/31/2021, coverage period: 1/1/2021 - 2/2/2021": (None, None),
        "Coverage period: 1/1/2021 - 12/31/20211": (None, None), "Coverage period: 1/1/21 - 12/31/21": (None, None), "": (None, None)}
    rows = [(text, [None, text, "coverage period 3/3/2020-4/4/2020"]) for text in texts] + [("fourth", ["", "", "", next(iter(texts))]), ("null", None)]
    first, last = coverage_period("pages")
    found = {r[0]: (r[1], r[2]) for r in spark.createDataFrame(rows, "name string, pages array<string>").select("name", first, last).collect()}
    later = (day(2020, 3, 3), day(2020, 4, 4))
    expected = {text: later if days == (None, None) and "2/30" not in text else days for text, days in texts.items()}
    assert found == expected | {"fourth": (None, None), "null": (None, None)}
