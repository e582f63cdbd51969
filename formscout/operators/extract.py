"""Extracting the first pages of stored documents, once per content hash.

The job is Spark's; the decoder is a parameter: ``extractor(data, max_pages)``
returns the text of the first ``max_pages`` pages, or raises. Bodies are decoded where
they are read and never enter a shuffle: a task skips contents that it has already
seen, and only the extracted texts are reduced to one row per content hash. A task
decodes in one process of its own and ends it when a document passes the time limit, so
a hanging decoder does not slow the documents after it. An error or timeout becomes a row
with ``pages`` null and the error text ('timeout' for a timeout), so a timed-out document
can be retried later.
"""

from __future__ import annotations

import multiprocessing
from collections.abc import Callable
from multiprocessing.connection import Connection
from multiprocessing.process import BaseProcess

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_SCHEMA = "file_hash string, pages array<string>, error string"
TIMEOUT = "timeout"


def form_feed_pages(data: bytes, max_pages: int = 3) -> list[str]:
    """Decoder for text documents whose pages are separated by form feeds.

    A leading '%PDF-' header line and a trailing '%%EOF' line are removed; the bytes
    must be valid UTF-8.
    """
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError as exc:
        raise ValueError(f"undecodable document: {exc.reason}") from None
    if text.startswith("%PDF-"):
        text = text.split("\n", 1)[1] if "\n" in text else ""
    if text.endswith("%%EOF"):
        text = text[: -len("%%EOF")]
        if text.endswith("\n"):
            text = text[:-1]
    return text.split("\f")[:max_pages]


def pdfminer_pages(data: bytes, max_pages: int = 3) -> list[str]:
    """Decoder for real PDF files through the optional ``pdfminer.six`` package."""
    import io

    from pdfminer.high_level import extract_text  # optional dependency

    text = extract_text(io.BytesIO(data), maxpages=max_pages)
    return text.split("\f")[:max_pages]


def _serve(connection: Connection, caller: Connection, extractor: Callable, max_pages: int) -> None:
    """Decode one document after another until the caller goes away."""
    caller.close()
    while True:
        try:
            body = connection.recv_bytes()
        except EOFError:
            return
        try:
            connection.send((list(extractor(body, max_pages))[:max_pages], None))
        except Exception as exc:
            connection.send((None, f"{type(exc).__name__}: {exc}"))


class Decoder:
    """Runs an extractor in a process of its own. A document that takes too long, or brings
    the process down, costs that process; the next document gets a new one."""

    def __init__(self, extractor: Callable, max_pages: int, timeout: float):
        self.extractor, self.max_pages, self.timeout = extractor, max_pages, timeout
        self.process: BaseProcess | None = None
        self.connection: Connection | None = None

    def _start(self) -> None:
        context = multiprocessing.get_context("fork")
        self.connection, theirs = context.Pipe()
        self.process = context.Process(target=_serve, args=(theirs, self.connection, self.extractor, self.max_pages), daemon=True)
        self.process.start()
        theirs.close()

    def stop(self) -> None:
        if self.process is not None:
            self.process.kill()
            self.process.join()
            self.connection.close()
            self.process = None

    def read(self, body: bytes) -> tuple[list[str] | None, str | None]:
        """The document's pages, or the error that it gave."""
        if self.process is None:
            self._start()
        try:
            self.connection.send_bytes(body)
            if self.connection.poll(self.timeout or None):
                return self.connection.recv()
            self.stop()
            return None, TIMEOUT
        except (EOFError, OSError):
            self.stop()
            return None, "the decoder broke down"


def _extract_batches(extractor: Callable, max_pages: int, timeout: float):
    def run(batches):
        seen = set()
        decoder = Decoder(extractor, max_pages, timeout)
        try:
            for pdf in batches:
                first = ~pdf["file_hash"].duplicated() & ~pdf["file_hash"].isin(seen)
                pdf = pdf[first]
                seen.update(pdf["file_hash"])
                read = [(None, "ValueError: empty body") if body is None else decoder.read(bytes(body)) for body in pdf["body"]]
                yield pd.DataFrame({"file_hash": pdf["file_hash"].to_numpy(), "pages": [pages for pages, _ in read],
                                    "error": [error for _, error in read]})
        finally:
            decoder.stop()
    return run


def extract_texts(documents: DataFrame, extractor: Callable = form_feed_pages, max_pages: int = 3,
                  timeout: float = 20) -> DataFrame:
    """(file_hash, pages, error) for every distinct content among ``documents``.

    ``documents`` needs a ``body`` column; ``file_hash`` (MD5 hex) is computed when
    absent.
    """
    docs = documents
    if "file_hash" not in docs.columns:
        docs = docs.withColumn("file_hash", F.md5("body"))
    texts = docs.select("file_hash", "body").mapInPandas(_extract_batches(extractor, max_pages, timeout), TEXTS_SCHEMA)
    # Of several readings of one content a successful one counts.
    best = F.min_by(F.struct("pages", "error"), F.struct(F.col("pages").isNull(), F.coalesce("error", F.lit(""))))
    return texts.groupBy("file_hash").agg(best.alias("text")).select("file_hash", "text.pages", "text.error")
