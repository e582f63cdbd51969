"""Packing documents into token windows by best fit, largest first.

A document is its token ids and an end mark. Overlong documents are first cut into full
windows. The rests, from the longest to the shortest, each go to the open window that they
leave the least room in; a segment tree over the remaining capacities finds it. Each task
packs the documents it has read, up to a bounded number of rests at a time, so nothing is
shuffled. A window whose length is a power of two needs no padding, so the few windows that
stay rather empty are cut at powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from formscout.llm.common import read_table, rows_of, strings
from formscout.llm.tokens import token_ids

WINDOW = 1024
END_ID = 0
# Rests that are packed together.
RESTS = 16_384
# A window padded by more than this share is cut at powers of two instead.
MAX_PADDING = 0.02


class RoomTree:
    """Open windows by remaining capacity, in a segment tree that counts them per range."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, bin_id: int) -> None:
        self.open[room].append(bin_id)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``need``, or None."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """Positions of ``lengths``, none above ``window``, grouped into windows."""
    tree, bins = RoomTree(window), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[item])
        room, at = found or (window, len(bins))
        if found is None:
            bins.append([])
        bins[at].append(item)
        if room > lengths[item]:
            tree.put(room - lengths[item], at)
    return bins


def cut_lengths(total: int, window: int, max_padding: float = MAX_PADDING) -> list[int]:
    """Lengths to cut a window of ``total`` tokens into: itself if nearly full, else powers of two."""
    cuts = []
    while total and window - total > max_padding * window:
        cuts.append(1 << (total.bit_length() - 1))
        total -= cuts[-1]
    return cuts + [total] * (total > 0)


def _pack(path: str, window: int, with_ids: bool, schema: pa.Schema):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        pieces, rests = [], []

        def piece(doc, start, ids, total, at, offset):
            return doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, at, offset, ids if with_ids else None

        def settle():
            nonlocal sequence
            for members in best_fit([len(r[2]) for r in rests], window):
                cuts = cut_lengths(sum(len(rests[m][2]) for m in members), window)
                offset = 0
                for m in members:
                    doc, start, ids, total = rests[m]
                    while len(ids):
                        part = ids[:cuts[0] - offset]
                        pieces.append(piece(doc, start, part, total, sequence, offset))
                        start, ids, offset = start + len(part), ids[len(part):], offset + len(part)
                        if offset == cuts[0]:
                            cuts.pop(0)
                            sequence, offset = sequence + 1, 0
            rests.clear()

        def flush():
            *columns, ids = zip(*pieces)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, schema)]
            if with_ids:
                offsets = np.r_[0, np.cumsum(columns[2])].astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32)))
            pieces.clear()
            return pa.RecordBatch.from_arrays(arrays, names=schema.names)

        for batch in rows_of(batches, 256):
            for doc, text in zip(batch.column("doc_id").to_pylist(), strings(batch)):
                ids = np.append(token_ids(path, text), np.uint32(END_ID)).astype(np.uint32)
                full = len(ids) - len(ids) % window
                for start in range(0, full, window):
                    pieces.append(piece(doc, start, ids[start:start + window], len(ids), sequence, 0))
                    sequence += 1
                if full < len(ids):
                    rests.append((doc, full, ids[full:].copy(), len(ids)))
            if len(rests) >= RESTS:
                settle()
            if pieces:
                yield flush()
        settle()
        if pieces:
            yield flush()
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Pieces of the rows of ``docs`` (doc_id, text) and where they lie in which sequence.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can read. Null and
    empty texts are their end mark alone; repeated rows are packed as often as they occur;
    other columns are ignored. ``with_ids`` adds the token ids of each piece.
    """
    kind = docs.schema["doc_id"].dataType
    fields = [("doc_id", pa.int64() if kind.typeName() != "string" else pa.string()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
              ("offset", pa.int64())]
    fields += [("ids", pa.list_(pa.int32()))] * with_ids
    names = f"doc_id {'string' if kind.typeName() == 'string' else 'long'}, start long, length long, ids_crc32 long," \
            " doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer, window, with_ids, pa.schema(fields)), names)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 1024 tokens of the public byte-level vocabulary."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
