"""Round trips through files: roster CSV, document store, run logs, reports, state."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from formscout.schemas import UNITS
from formscout.sources.files import empty_documents, read_documents, read_roster
from formscout.sources.state import latest_snapshot, load_table, save_snapshot, save_table


def test_roster_csv_keeps_leading_zeros(spark, tmp_path):
    path = tmp_path / "roster.csv"
    path.write_text('ID,PLANT,MNAME1,MNAME2,ST\n007,01,"ELM, CITY  ",,TX\n')
    rows = read_roster(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("007", "01", "ELM, CITY  ", None, "TX")]


def test_documents_read_back_by_relative_path(spark, tmp_path):
    store = tmp_path / "store"
    (store / "full").mkdir(parents=True)
    (store / "full" / "abc.pdf").write_bytes(b"%PDF-1.5\nhello\x0cworld")
    for root in (str(store), f"file:{store}/", f"file://{store}"):
        docs = read_documents(spark, root).collect()
        assert [(r["relative_path"], bytes(r["body"])) for r in docs] == [("full/abc.pdf", b"%PDF-1.5\nhello\x0cworld")]
    with pytest.raises(ValueError):
        read_documents(spark, "store")


def test_empty_files_are_found_in_every_folder(spark, tmp_path):
    tmp_path = tmp_path / "file store"
    for name in ("top.pdf", "full/a b+c%20.pdf", "full/deep/er/x.pdf", "_hidden/y.pdf", "full/.part"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"")
    (tmp_path / "full" / "read.pdf").write_bytes(b"x")
    for root in (str(tmp_path), f"file:{tmp_path}/"):
        found = sorted(r["relative_path"] for r in empty_documents(spark, root).collect())
        assert found == ["full/a b+c%20.pdf", "full/deep/er/x.pdf", "top.pdf"]


def test_state_table_append_replace_scan(spark, tmp_path, sf0001):
    units = spark.read.schema(UNITS).parquet(os.path.join(sf0001, "unit_state.parquet"))
    base = str(tmp_path / "units")
    first = save_snapshot(units, base)
    save_table(units.limit(3), first, "append")
    assert latest_snapshot(spark, base, UNITS).count() == units.count() + 3
    with pytest.raises(ValueError):
        save_table(units, first, "overwrite")
    with pytest.raises(Exception):
        save_table(units, first, "error")
    save_snapshot(units, base)
    back = latest_snapshot(spark, base, UNITS)
    assert back.count() == units.count()
    assert back.filter(F.col("unit_id").startswith("0")).count() == units.filter(F.col("unit_id").startswith("0")).count()
    # The replaced snapshot is kept whole, not deleted.
    assert load_table(spark, first, UNITS).count() == units.count() + 3


def test_latest_snapshot_skips_unfinished_writes(spark, tmp_path, sf0001):
    units = spark.read.schema(UNITS).parquet(os.path.join(sf0001, "unit_state.parquet"))
    base = str(tmp_path / "units")
    save_snapshot(units, base)
    # A folder sorting last but without the marker stands for a write that never finished.
    (tmp_path / "units" / "snapshot=99999999T999999999999-unfinished").mkdir()
    assert latest_snapshot(spark, base, UNITS).count() == units.count()
