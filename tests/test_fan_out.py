"""Hosts and domains that many units share: what is given to each unit is spread over tasks,
and what all of them have in common is worked out once."""

import os

import pytest
from pyspark.sql import functions as F
from formscout.operators import recovery as R
from formscout.operators import skew
from formscout.schemas import  TEXTS, UNITS


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _portal_units(spark, n=30):
    return _rows(spark, UNITS, [{"unit_id": f"u{i}", "name": f"Unit {i}", "start_url": "http://portal.test/"} for i in range(n)])


def _largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)


@pytest.mark.parametrize("limit", [-1, 1000])
@pytest.mark.parametrize("together", [None, "run"])
def test_a_fan_out_join_equals_a_plain_join(spark, monkeypatch, limit, together):
    monkeypatch.setattr(skew, "LOOKUP_LIMIT", limit)
    big = spark.createDataFrame([("hot", i, f"r{i % 3}") for i in range(60)] + [("cold", 1, None), ("cold", 1, None), (None, 2, "r0")],
                                "k string, v int, run string")
    lookup = spark.createDataFrame([("hot", i) for i in range(20)] + [("cold", 1), ("alone", 1), (None, 3)], "k string, w int")
    got = skew.fan_out_join(big, lookup, "k", together, rows_per_task=50)
    assert sorted(map(str, got.select("k", "v", "run", "w").collect())) == sorted(
        map(str, big.join(lookup, "k").select("k", "v", "run", "w").collect()))


@pytest.mark.parametrize("together", [None, "run"])
def test_a_busy_key_is_spread_when_the_lookup_is_large(spark, monkeypatch, together):
    monkeypatch.setattr(skew, "LOOKUP_LIMIT", 40)
    big = spark.createDataFrame([("hot", i, f"r{i % 2}") for i in range(100)] + [("k1", 1, "r0"), ("k1", 1, "r0"), (None, 2, None)],
                                "k string, v int, run string")
    lookup = spark.createDataFrame([("hot", i) for i in range(30)] + [(f"k{i}", i) for i in range(30)] + [(None, 3)], "k string, w int")
    got = skew.fan_out_join(big.coalesce(1), lookup, "k", together, rows_per_task=100)
    assert sorted(map(str, got.select("k", "v", "run", "w").collect())) == sorted(
        map(str, big.join(lookup, "k").select("k", "v", "run", "w").collect()))
    # Broadcast keys are dealt evenly, without a copy of the lookup for each task.
    assert _largest_task(got) <= 450


def test_failures_of_a_shared_domain_are_spread(spark, small_tasks):
    failures = spark.createDataFrame([(f"http://portal.test/{i}", "portal.test") for i in range(100)], "url string, domain string")
    domains = spark.createDataFrame([(f"u{i}", "Portal.test") for i in range(30)], "unit_id string, domain string")
    given = R.attribute_failures(failures.coalesce(1), domains)
    assert given.count() == 3000 and _largest_task(given) <= 300


def test_failures_of_a_shared_domain_are_spread_among_many_domains(spark, monkeypatch, small_tasks):
    monkeypatch.setattr(skew, "LOOKUP_LIMIT", 40)
    failures = spark.createDataFrame([(f"http://portal.test/{i}", "portal.test") for i in range(100)] + [("http://d1.test/", "d1.test")],
                                     "url string, domain string")
    domains = spark.createDataFrame([(f"u{i}", "Portal.test") for i in range(30)] + [(f"v{i}", f"d{i}.test") for i in range(30)],
                                    "unit_id string, domain string")
    given = R.attribute_failures(failures.coalesce(1), domains)
    assert given.count() == 3001 and _largest_task(given) <= 300


def test_only_telling_failures_reach_the_units(spark):
    failures = spark.createDataFrame([(f"http://{d}.test/{i}", f"{d}.test") for d in "ab" for i in range(50)], "url string, domain string")
    hits = spark.createDataFrame([("http://a.test/7", "f.pdf"), ("http://a.test/9", "g.pdf")], "url string, filename string")
    telling = sorted(r["url"] for r in R.reported_failures(failures, hits).collect())
    assert len(telling) == 3 and telling[:2] == ["http://a.test/7", "http://a.test/9"]
    one_each = {r["domain"]: r["url"] for r in R.reported_failures(failures, hits, every_hit=False).collect()}
    assert sorted(one_each) == ["a.test", "b.test"] and one_each["a.test"] in telling[:2]


def test_failures_are_counted_over_all_domains_of_a_unit(spark):
    failures = spark.createDataFrame([("http://a.test/1", "a.test"), ("http://a.test/2", "a.test"), ("http://b.test/", "b.test")],
                                     "url string, domain string")
    domains = spark.createDataFrame([("u", "a.test"), ("u", "A.test"), ("u", "b.test"), ("v", "b.test"), ("w", "c.test")],
                                    "unit_id string, domain string")
    assert sorted(map(tuple, R.failures_per_unit(failures, domains).collect())) == [("u", 3), ("v", 1)]


def test_units_of_one_site_share_their_catalogue(spark):
    hosts = spark.createDataFrame([("u", "www.a.test"), ("v", "www.a.test"), ("w", "www.a.test")], "unit_id string, host string")
    domains = spark.createDataFrame([("u", "a.test"), ("v", "A.test"), ("w", "b.test"), ("x", "b.test")], "unit_id string, domain string")
    units = R.unit_sites(hosts, domains)
    assert units.select("site").distinct().count() == 3
    crawled = spark.createDataFrame([("www.a.test", "http://www.a.test/1", "h")], "host string, url string, file_hash string")
    recovered = spark.createDataFrame([("a.test", "http://www.a.test/1", "h"), ("b.test", "http://b.test/2", "h")],
                                      "domain string, url string, file_hash string")
    forms = R.catalog_forms(units, crawled, recovered, _rows(spark, TEXTS, [{"file_hash": "h", "pages": ["no dates"]}]))
    found = {r["unit_id"]: (r["n_urls"], r["from_crawl"], r["from_recovery"]) for r in forms.collect()}
    assert found == {"u": (1, True, True), "v": (1, True, True), "w": (2, True, True), "x": (1, False, True)}
