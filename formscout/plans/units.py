"""Jobs over the roster and the unit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.operators import units as U
from formscout.schemas import UNITS
from formscout.session import work_dir
from formscout.sources.state import latest_snapshot, load_table, new_tag, save_snapshot, save_table
from formscout.sources.tables import Tables

LOAD_UNITS_COLUMNS = ["unit_id", "source_id", "plant", "name1", "name2", "state", "name",
                      "start_url", "is_searched", "is_scraped", "page_count",
                      "document_count", "match_count"]


def load_units(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the unit table from the raw roster and write it with its two reports.

    Writes ``units`` (the table), ``rejected`` (roster rows without a key) and
    ``conflicts`` (keys whose rows differ after cleaning) under ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "load_units")
    roster = Tables(spark, data_dir).roster
    return _write_units(U.load_units(roster), roster, out_dir).select(*LOAD_UNITS_COLUMNS)


def _write_units(units: DataFrame, roster: DataFrame, out_dir: str) -> DataFrame:
    tag = new_tag()
    path = save_snapshot(units, f"{out_dir}/units", tag)
    save_snapshot(U.rejected_roster_rows(roster), f"{out_dir}/rejected", tag)
    save_snapshot(U.conflicting_keys(roster), f"{out_dir}/conflicts", tag)
    return load_table(units.sparkSession, path, UNITS)


def start_next_year(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open a collection year: this year's roster against last year's units.

    Known start URLs and external domains are carried over, which saves searching for them.
    Writes the new unit table and the two roster reports as ``load_units`` does, and returns
    which units are new, renamed, kept or gone.
    """
    out_dir = out_dir or work_dir(spark, "next_year")
    t = Tables(spark, data_dir)
    units, last_year = U.load_units(t.roster), t.unit_state
    known = last_year.select("unit_id", F.col("start_url").alias("known_url"), F.col("external_domain").alias("known_domain"))
    carried = U.update_units(units, known, {"start_url": F.col("known_url"), "external_domain": F.col("known_domain")})
    return U.match_years(_write_units(carried, t.roster, out_dir), last_year)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.constraint_violations(Tables(spark, data_dir).unit_state)


def units_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.units_to_search(Tables(spark, data_dir).unit_state).select("unit_id", "name", "state")


def search_strings(spark: SparkSession, data_dir: str, term: str = U.SEARCH_TERM,
                   exclusions: str = U.SEARCH_EXCLUSIONS) -> DataFrame:
    return U.search_strings(Tables(spark, data_dir).unit_state, term, exclusions)


def with_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.with_host(Tables(spark, data_dir).unit_state).select("unit_id", "host")


def save_state_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of the unit table through a state folder: replace, append, scan.

    The earlier year's table is written as a snapshot, replaced by a newer snapshot,
    appended to once more, and the latest snapshot is scanned back with the declared
    schema; the result holds every unit twice.
    """
    out_dir = out_dir or work_dir(spark, "state")
    units = Tables(spark, data_dir).unit_state
    base = f"{out_dir}/unit_state"
    save_snapshot(units, base)
    newer = save_snapshot(units, base)
    save_table(units, newer, "append")
    return latest_snapshot(spark, base, UNITS)
