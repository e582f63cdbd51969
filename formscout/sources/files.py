"""Reading a raw roster file and the stored document files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formscout.schemas import ROSTER

# Scheme and host of a path, as in 'hdfs://name:8020/data' or 'file:/data'.
_FILE_SYSTEM_RE = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?)?"


def read_roster(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a roster with every column as text, so identifiers keep leading zeros.

    CSV files need a header row with the columns ID, PLANT, MNAME1, MNAME2, ST.
    """
    if fmt == "csv":
        return (spark.read.schema(ROSTER).option("header", "true").option("escape", '"')
                .option("enforceSchema", "false").csv(path))
    return spark.read.schema(ROSTER).format(fmt).load(path)


def read_documents(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Stored document files under ``root``: (relative_path, body, length).

    ``relative_path`` is the path below ``root`` (for example ``full/<sha1>.pdf``), so it
    joins with the document log. The binary file source reports full URIs, also for a root
    on the default file system that names none, so only the folders below scheme and host
    are compared. A relative root is refused.
    """
    below = _path_below(root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(root).select(below.alias("relative_path"), F.col("content").alias("body"), "length")


def empty_documents(spark: SparkSession, root: str) -> DataFrame:
    """relative_path of the stored files without any byte, which Spark's file sources skip.

    Folders are listed in tasks, one level below the other, and only folders and empty
    files are kept. As in Spark's own reads, names that start with '_' or '.' are left out.
    """
    _path_below(root)
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    storage = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    uri = storage.makeQualified(folder).toUri().toString()

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch["relative_path"]:
                found = files.get_file_info(fs.FileSelector(f"{base}/{name}".rstrip("/")))
                kept = [(f"{name}/{e.base_name}".lstrip("/"), e.type == fs.FileType.Directory) for e in found
                        if not e.base_name.startswith(("_", ".")) and (e.type == fs.FileType.Directory or e.size == 0)]
                yield pd.DataFrame(kept, columns=["relative_path", "is_folder"])

    folders, empty = spark.createDataFrame([("",)], "relative_path string"), []
    while not folders.isEmpty():
        level = (folders.repartition("relative_path").mapInPandas(entries, "relative_path string, is_folder boolean")
                 .checkpoint(eager=True))
        empty.append(level.filter(~F.col("is_folder")).select("relative_path"))
        folders = level.filter("is_folder").select("relative_path")
    return reduce(DataFrame.union, empty)


def _path_below(root: str):
    base = re.sub(_FILE_SYSTEM_RE, "", root).rstrip("/")
    if base and not base.startswith("/"):
        raise ValueError(f"the document folder must be absolute, not {root!r}")
    return F.regexp_extract(F.col("path"), _FILE_SYSTEM_RE + _regex_quote(base) + r"/+(.*)$", 1)


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)
