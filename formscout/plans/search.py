"""Jobs over captured search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.operators import audit as A
from formscout.operators import search as S
from formscout.schemas import UNITS
from formscout.session import work_dir
from formscout.sources.state import load_table, new_tag, save_snapshot
from formscout.sources.tables import Tables


def _candidates(t: Tables) -> DataFrame:
    return S.rank_search_results(t.search_responses, t.unit_state)


def rank_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidates(Tables(spark, data_dir))


def within_quota(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return S.within_quota(Tables(spark, data_dir).search_responses, n)


def assign_first_url(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.assign_first_url(t.unit_state, _candidates(t)).select(
        "unit_id", "start_url", "is_searched", "searched_at")


def assign_next_url(spark: SparkSession, data_dir: str, rank: int = 2) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.assign_next_url(t.unit_state, _candidates(t), rank).select("unit_id", "start_url")


def find_start_urls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose start URLs from the latest search of each unit to search.

    Writes the candidate table and the updated unit table under ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "find_start_urls")
    t = Tables(spark, data_dir)
    updated, candidates = S.find_start_urls(t.unit_state, t.search_responses)
    tag = new_tag()
    save_snapshot(candidates, f"{out_dir}/candidates", tag)
    path = save_snapshot(updated, f"{out_dir}/units", tag)
    return load_table(spark, path, UNITS).select("unit_id", "start_url", "is_searched", "searched_at")


def search_result_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.search_result_hosts(S.rank_search_results(Tables(spark, data_dir).search_responses))


def search_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.search_call_summary(Tables(spark, data_dir).search_responses)


def alternate_candidates(spark: SparkSession, data_dir: str, rank: int | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.alternate_candidates(_candidates(t), A.leftover_units(t.unit_state), rank)


def separate_shared_urls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give units that share a start URL search results of their own, so that each site's
    forms count for one unit. Writes the unit table, where moved units start from scratch."""
    out_dir = out_dir or work_dir(spark, "separate")
    t = Tables(spark, data_dir)
    changes = S.separate_shared_urls(t.unit_state, _candidates(t)).checkpoint(eager=True)
    moved = changes.filter("change = 'moved'").select("unit_id", F.col("new_start_url").alias("new_url"))
    save_snapshot(S.restart_units(t.unit_state, moved), f"{out_dir}/units")
    return changes
