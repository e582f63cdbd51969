"""Captured search results: ranking, quota, and choosing start URLs from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formscout.functions.urls import host_of
from formscout.operators.units import units_to_search, update_units

# Only the links of a search payload are needed; the declared schema keeps the parse
# small and makes a payload without ``items`` give an empty result.
LINKS_SCHEMA = "struct<items:array<struct<link:string>>>"


def _links(payload_col: str = "payload"):
    return F.from_json(F.col(payload_col), LINKS_SCHEMA)["items"]


def _unit_names(units: DataFrame) -> DataFrame:
    return units.groupBy("unit_id").agg(F.min("name").alias("name"))


def rank_search_results(search_responses: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """One row per item link of every successful search call, ranked from 1.

    Calls with an error, or whose payload has no ``items``, give no rows. The unit's
    name comes from ``units`` (null when the unit is unknown).
    """
    calls = search_responses.filter(F.col("error").isNull()).select(
        "unit_id", "searched_at", _links().alias("items"))
    ranked = calls.select("unit_id", "searched_at", F.posexplode("items").alias("pos", "item")).select(
        "unit_id", "searched_at",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.link").alias("start_url"),
    )
    if units is not None:
        ranked = ranked.join(_unit_names(units), "unit_id", "left")
    else:
        ranked = ranked.withColumn("name", F.lit(None).cast("string"))
    return ranked.select("unit_id", "searched_at", "rank", "start_url", "name",
                         F.lit(True).alias("is_searched"))


def newest_candidates(candidates: DataFrame) -> DataFrame:
    """Per (unit, rank), the candidate of the newest search call."""
    best = F.max_by(F.struct("searched_at", "start_url", "name"), "searched_at")
    return candidates.groupBy("unit_id", "rank").agg(best.alias("c")).select(
        "unit_id", "rank", "c.searched_at", "c.start_url", "c.name")


def within_quota(search_responses: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` calls that returned, in (unit_id, searched_at) order.

    A call that raised uses no quota; one with an empty result uses one.
    """
    return (search_responses.filter(F.col("error").isNull())
            .select("unit_id", "searched_at")
            .orderBy("unit_id", "searched_at").limit(n))


def assign_first_url(units: DataFrame, candidates: DataFrame) -> DataFrame:
    """Units without a start URL take their newest rank-1 result and are marked searched."""
    rank1 = newest_candidates(candidates).filter(F.col("rank") == 1).select(
        "unit_id", F.col("start_url").alias("new_url"), F.col("searched_at").alias("new_at"))
    return update_units(
        units, rank1,
        {"start_url": F.col("new_url"), "is_searched": F.lit(True), "searched_at": F.col("new_at")},
        when=F.col("start_url").isNull(),
    )


def assign_next_url(units: DataFrame, candidates: DataFrame, rank: int = 2) -> DataFrame:
    """Units whose scrape failed (``is_scraped`` false, not null) take the result at ``rank``."""
    at_rank = newest_candidates(candidates).filter(F.col("rank") == rank).select(
        "unit_id", F.col("start_url").alias("new_url"))
    return update_units(units, at_rank, {"start_url": F.col("new_url")},
                        when=F.col("is_scraped") == F.lit(False))


def override_urls(units: DataFrame, candidates: DataFrame, choices: DataFrame) -> DataFrame:
    """Apply hand-picked results: ``choices`` holds (unit_id, rank).

    A chosen unit with a candidate at its rank gets that link as start URL, its
    scraped flag set false and its three counters set to 0. The old crawl rows are
    not removed, so a later ingest restores the counters from them.
    """
    choice = choices.groupBy("unit_id").agg(F.min("rank").alias("rank"))
    picked = choice.join(newest_candidates(candidates), ["unit_id", "rank"], "inner").select(
        "unit_id", F.col("start_url").alias("new_url"))
    return restart_units(units, picked)


def latest_call_candidates(search_responses: DataFrame, units: DataFrame) -> DataFrame:
    """Candidates of each unit-to-search's latest successful call (largest searched_at).

    The payload is parsed to its links before the reduction, so only link arrays move.
    """
    calls = search_responses.filter(F.col("error").isNull()).select(
        "unit_id", "searched_at", _links().alias("items"))
    latest = calls.groupBy("unit_id").agg(
        F.max_by(F.struct("searched_at", "items"), "searched_at").alias("c"))
    targets = units_to_search(units).select("unit_id", "name")
    targets = targets.groupBy("unit_id").agg(F.min("name").alias("name"))
    chosen = latest.join(targets, "unit_id", "inner")
    return chosen.select("unit_id", "name", F.col("c.searched_at").alias("searched_at"),
                         F.posexplode("c.items").alias("pos", "item")).select(
        "unit_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.link").alias("start_url"),
        "name",
        F.lit(True).alias("is_searched"),
        "searched_at",
    )


def find_start_urls(units: DataFrame, search_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Choose start URLs from captured searches; returns (updated units, candidates).

    Only units with neither a start URL nor an external domain are searched. A unit
    whose latest successful call has a rank-1 link takes it exactly as given, is
    marked searched and gets that call's time. Others keep every value, including
    units searched without result, which are therefore searched again next time.
    """
    # Read by both outputs: parse the payloads once.
    candidates = latest_call_candidates(search_responses, units).checkpoint(eager=True)
    rank1 = candidates.filter((F.col("rank") == 1) & F.col("start_url").isNotNull()).select(
        "unit_id", F.col("start_url").alias("new_url"), F.col("searched_at").alias("new_at"))
    updated = update_units(
        units, rank1,
        {"start_url": F.col("new_url"), "is_searched": F.lit(True), "searched_at": F.col("new_at")},
        when=F.col("start_url").isNull() & F.col("external_domain").isNull(),
    )
    return updated, candidates


def search_result_hosts(candidates: DataFrame) -> DataFrame:
    """Hosts in search results: links, distinct units and rank-1 links per host."""
    return (candidates.withColumn("host", F.lower(host_of("start_url")))
            .groupBy("host").agg(
                F.count(F.lit(1)).alias("n_links"),
                F.count_distinct("unit_id").alias("n_units"),
                F.count_if(F.col("rank") == 1).alias("n_rank1")))


def alternate_candidates(candidates: DataFrame, chosen_units: DataFrame, rank: int | None = None) -> DataFrame:
    """Search results of the chosen units, optionally only at one rank."""
    out = candidates.join(chosen_units.select("unit_id"), "unit_id", "left_semi")
    if rank is not None:
        out = out.filter(F.col("rank") == rank)
    return out.select("unit_id", "searched_at", "rank", "start_url", "name")


def search_call_summary(search_responses: DataFrame) -> DataFrame:
    """Per unit: search calls made, failed, empty and with links, the last call's time
    and the number of distinct rank-1 links among successful calls.

    Shows quota spent on units that are searched again and again without a result.
    """
    calls = search_responses.select("unit_id", "searched_at", "error", _links().alias("items"))
    ok = F.col("error").isNull()
    n_links = F.coalesce(F.size("items"), F.lit(0))
    return calls.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(~ok).alias("n_failed"),
        F.count_if(ok & (n_links <= 0)).alias("n_empty"),
        F.count_if(ok & (n_links > 0)).alias("n_with_links"),
        F.max("searched_at").alias("last_searched_at"),
        F.count_distinct(F.when(ok, F.try_element_at(F.col("items"), F.lit(1))["link"])).alias("n_rank1_links"),
    )


def separate_shared_urls(units: DataFrame, candidates: DataFrame) -> DataFrame:
    """Leave each start URL that several matched units share to one of them, and move the others.

    The unit that found the URL at the best rank keeps it. The others take search results
    that no unit starts at, best ranks first and then by unit_id, each link once. Returns
    (unit_id, start_url, change, new_start_url, rank), where ``change`` is 'kept', 'moved' or
    'stuck' if no link was left.

    A unit and a link that are each other's first choice are matched in any order of
    processing, so every turn settles all such pairs at once instead of one after another.
    """
    matched = units.filter((F.col("match_count") > 0) & F.col("start_url").isNotNull()).select("unit_id", "start_url")
    shared = matched.groupBy("start_url").agg(F.count("*").alias("n_units")).filter("n_units > 1").select("start_url")
    matched = matched.join(shared, "start_url").checkpoint(eager=True)
    found = (newest_candidates(candidates).filter(F.col("start_url").isNotNull())
             .join(matched.select("unit_id"), "unit_id", "left_semi")
             .groupBy("unit_id", F.col("start_url").alias("link")).agg(F.min("rank").alias("rank")).checkpoint(eager=True))
    own = found.withColumnsRenamed({"link": "start_url", "rank": "own_rank"})
    first = F.min(F.struct(F.col("own_rank").isNull(), "own_rank", "unit_id"))["unit_id"]
    keepers = (matched.join(own, ["unit_id", "start_url"], "left").groupBy("start_url").agg(first.alias("unit_id"))
               .select("unit_id").checkpoint(eager=True))

    taken = units.filter(F.col("start_url").isNotNull()).select(F.col("start_url").alias("link")).distinct()
    choices = (found.join(keepers, "unit_id", "left_anti").join(taken, "link", "left_anti")
               .select("unit_id", "link", "rank").checkpoint(eager=True))
    moved = choices.limit(0)
    while not choices.isEmpty():
        wanted = choices.groupBy("unit_id").agg(F.min("rank").alias("rank"))
        given = choices.groupBy("link").agg(F.min(F.struct("rank", "unit_id")).alias("c")).select("link", "c.unit_id", "c.rank")
        settled = given.join(wanted, ["unit_id", "rank"]).select("unit_id", "link", "rank").checkpoint(eager=True)
        moved = moved.union(settled)
        choices = (choices.join(settled.select("unit_id"), "unit_id", "left_anti")
                   .join(settled.select("link"), "link", "left_anti").select("unit_id", "link", "rank").checkpoint(eager=True))
    change = F.when(F.col("keeps"), "kept").when(F.col("link").isNotNull(), "moved").otherwise("stuck")
    return (matched.join(keepers.withColumn("keeps", F.lit(True)), "unit_id", "left").join(moved, "unit_id", "left")
            .select("unit_id", "start_url", change.alias("change"), F.coalesce("link", "start_url").alias("new_start_url"), "rank"))


def restart_units(units: DataFrame, moved: DataFrame) -> DataFrame:
    """``units`` with the new start URLs of ``moved`` (unit_id, new_url), to be scraped from scratch."""
    zero = F.lit(0).cast("bigint")
    return update_units(units, moved, {
        "start_url": F.col("new_url"), "is_scraped": F.lit(False),
        "page_count": zero, "document_count": zero, "match_count": zero})
