"""Emit each document URL only the first time it appears in the download stream.

The URLs seen so far are keyed state of the stream, kept in its checkpoint: a trigger looks
up only the URLs it brings and never reads what was emitted before. The session's state
store holds that state; ``formscout.session`` chooses RocksDB, which keeps it on disk.

Of a URL's rows in its first trigger, the earliest run's is emitted. Emitted rows are
appended under an attempt id of their own, and the attempt is then recorded in a commit
table with the stream (the id in its checkpoint) and the batch; readers take only committed
attempts. A replayed batch that was committed is skipped, and one that failed half-way is
written again under a new attempt, so retries and restarts never emit a URL twice and
nothing is ever deleted. A new checkpoint over earlier output starts without state, so its
batches are also compared with what the earlier streams emitted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from formscout.sources.state import committed, load_table, save_table, table_exists
from formscout.streaming.logs import stream_document_log

EMITTED_SCHEMA = "url string, run_id string, file_hash string, host string, attempt string"
COMMITS_SCHEMA = "stream string, batch bigint, attempt string"
# A micro-batch with at most this many new URLs is broadcast to the output of earlier streams.
BATCH_BROADCAST_LIMIT = 500_000


def _first_sighting(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The smallest (run_id, file_hash, host) of a URL that has no state yet; nulls come first."""
    if state.exists:
        return
    state.update((True,))
    rows = (row for batch in batches for row in batch[["run_id", "file_hash", "host"]].itertuples(index=False, name=None))
    first = min(rows, key=lambda row: [(not pd.isna(v), v if not pd.isna(v) else "") for v in row])
    yield pd.DataFrame([(*key, *first)], columns=["url", "run_id", "file_hash", "host"])


def first_sightings(log: DataFrame) -> DataFrame:
    """A stream of each URL of a streamed download log, once, with the row of its earliest
    run (smallest hash, then host, if that run's rows disagree). Null URLs are left out."""
    rows = log.filter(F.col("url").isNotNull()).select("url", "run_id", "file_hash", "host")
    return rows.groupBy("url").applyInPandasWithState(
        _first_sighting, "url string, run_id string, file_hash string, host string", "seen boolean",
        "append", GroupStateTimeout.NoTimeout)


def checkpoint_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the stream of a checkpoint folder; a restart keeps it."""
    return spark.read.json(f"{checkpoint_dir.rstrip('/')}/metadata").first()["id"]


def _without_emitted(batch: DataFrame, emitted: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose URL was not emitted; ``emitted`` is scanned, not shuffled,
    unless the batch is large."""
    batch = batch.checkpoint(eager=True)
    urls = batch.select("url")
    probe = F.broadcast(urls) if batch.count() <= BATCH_BROADCAST_LIMIT else urls
    return batch.join(emitted.select("url").join(probe, "url", "left_semi"), "url", "left_anti")


def start_new_downloads_stream(spark: SparkSession, document_dir: str, out_dir: str, checkpoint_dir: str,
                               fmt: str = "parquet", max_files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Start the stream; emitted rows accumulate under ``out_dir`` (see ``emitted_downloads``)."""
    stream = first_sightings(stream_document_log(spark, document_dir, fmt, max_files_per_trigger))
    rows_path, commits_path = f"{out_dir}/rows", f"{out_dir}/commits"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        commits = load_table(spark, commits_path, COMMITS_SCHEMA) if table_exists(spark, commits_path) else None
        stream_id = checkpoint_id(spark, checkpoint_dir)
        if commits is not None:
            own = F.col("stream") == stream_id
            if not commits.filter(own & (F.col("batch") == batch_id)).isEmpty():
                # The batch must still be computed, since that is what stores its state.
                batch.write.format("noop").mode("append").save()
                return
            earlier = commits.filter(~own)
            if not earlier.isEmpty():
                batch = _without_emitted(batch, committed(load_table(spark, rows_path, EMITTED_SCHEMA), earlier, []))
        attempt = uuid.uuid4().hex[:12]
        save_table(batch.select("*", F.lit(attempt).alias("attempt")), rows_path, "append", partition_by=["attempt"])
        save_table(spark.createDataFrame([(stream_id, batch_id, attempt)], COMMITS_SCHEMA), commits_path, "append")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def emitted_downloads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every URL the stream emitted, from committed attempts only."""
    rows_path, commits_path = f"{out_dir}/rows", f"{out_dir}/commits"
    if not table_exists(spark, rows_path) or not table_exists(spark, commits_path):
        return spark.createDataFrame([], EMITTED_SCHEMA).select("url", "run_id", "file_hash", "host")
    rows = committed(load_table(spark, rows_path, EMITTED_SCHEMA),
                     load_table(spark, commits_path, COMMITS_SCHEMA), [])
    return rows.select("url", "run_id", "file_hash", "host")
