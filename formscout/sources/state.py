"""State tables on Parquet: append, snapshot or scan, always with a declared schema.

Nothing here deletes or replaces data that is already stored. A table that changes
as a whole (the unit table, a candidate list) is written as a new snapshot folder
next to the earlier ones and read back as the latest; an append-only table takes new
rows in folders of their own. Where a retried task or a replayed batch could write
the same rows twice, each attempt appends under its own attempt id and the rows
become visible only when the attempt is recorded in a commit table afterwards, so an
attempt that failed half-way leaves files that no reader ever takes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SNAPSHOT_PREFIX = "snapshot="


def save_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` with mode 'append', or 'error' for a new table (the
    write fails if something is already there). Existing data is never replaced."""
    if mode not in ("append", "error"):
        raise ValueError(f"mode must be 'append' or 'error', not {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def new_tag(when: dt.datetime | None = None) -> str:
    """A unique tag that sorts by creation time: 'yyyyMMddTHHmmss' plus a random suffix."""
    when = when or dt.datetime.now()
    return f"{when.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def save_snapshot(df: DataFrame, base: str, tag: str | None = None) -> str:
    """Write ``df`` as a new snapshot folder under ``base`` and return its path."""
    return save_table(df, f"{base.rstrip('/')}/{SNAPSHOT_PREFIX}{tag or new_tag()}", "error")


def snapshot_names(spark: SparkSession, base: str) -> list[str]:
    """Names of the finished snapshot folders under ``base``, oldest first.

    A snapshot is finished when its write left the ``_SUCCESS`` marker; where the
    cluster is set not to write markers, every snapshot folder counts.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)
             if st.isDirectory() and st.getPath().getName().startswith(SNAPSHOT_PREFIX)]
    if conf.get("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").lower() == "false":
        return sorted(names)
    marked = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{n}/_SUCCESS"))]
    return sorted(marked)


def latest_snapshot(spark: SparkSession, base: str, schema: StructType | str) -> DataFrame:
    """The newest finished snapshot under ``base``."""
    names = snapshot_names(spark, base)
    if not names:
        raise FileNotFoundError(f"no snapshot under {base}")
    return load_table(spark, f"{base.rstrip('/')}/{names[-1]}", schema)


def committed(rows: DataFrame, commits: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose (``keys``, attempt) was recorded in ``commits``."""
    return rows.join(commits.select(*keys, "attempt").distinct(), [*keys, "attempt"], "left_semi")


def load_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Scan a state table (this year's or an earlier one) against a declared schema.

    Declaring the schema also keeps partition values such as '007' as strings.
    """
    return spark.read.schema(schema).parquet(path)


def load_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a state table, or an empty one of that schema if it does not exist yet."""
    return load_table(spark, path, schema) if table_exists(spark, path) else spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)
