"""Token-id files: documents' ids in a row, with Elias-Fano coded document boundaries.

A file holds one shard of consecutive documents:

    magic       8 bytes, ``HXTOKEN1``
    header      10 little-endian signed 64-bit integers: partition and number
                of the shard in it, documents, documents without a doc_id (they
                come first), ids, bytes per id, the first doc_id, and the byte
                lengths of the two sequences below and of the ids
    boundaries  Elias-Fano sequence: where each document's ids end
    doc_ids     Elias-Fano sequence: doc_id less the first one
    ids         unsigned little-endian integers of 2 or 4 bytes
    newline     one byte

An Elias-Fano sequence keeps n ascending numbers below u in about
n * (2 + log2(u / n)) bits and still finds the i-th one directly.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixframe.llm.text import blocks, buffers, hash_spans, ranges
from helixframe.session import ship_package

MAGIC = b"HXTOKEN1"
HEADER = struct.Struct("<10q")
SHARD_IDS = 2_000_000
SELECT_EVERY = 512
LIBRARY_BATCH = 5_000
KEPT_PARTS = 2_000_000
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
VISIBLE = np.zeros(256, bool)
VISIBLE[33:127] = True
MARK = np.zeros(256, bool)
MARK[list(b".,;:!?)")] = True
#: White space as the byte-level pre-tokeniser's pattern sees it.
WHITE = "[\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


class EliasFano:
    """A non-decreasing sequence of whole numbers from 0.

    The low bits of each number are stored as they are; the high parts are
    written in unary, number i as a one at place ``(value >> low_bits) + i``.
    The place of every 512th one is sampled, so ``sequence[i]`` counts ones
    from the sample on.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if n == 0:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint32))
        if values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError("the numbers must not fall, nor be negative")
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits)) & 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), places[::SELECT_EVERY].astype(np.uint32))

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        place, left = int(self.samples[i // SELECT_EVERY]), i % SELECT_EVERY
        byte = place // 8
        left += int(np.bitwise_count(self.high[byte] & ((1 << place % 8) - 1)))
        while left >= (ones := int(np.bitwise_count(self.high[byte]))):
            left, byte = left - ones, byte + 1
        place = byte * 8 + int(np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))[left])
        bits = np.arange(i * self.low_bits, (i + 1) * self.low_bits)
        low = (self.low[bits // 8] >> (bits % 8).astype(np.uint8)) & 1
        return ((place - i) << self.low_bits) | int((low.astype(np.int64) << np.arange(self.low_bits)).sum())

    def all(self) -> np.ndarray:
        """Every number, in order."""
        if self.n == 0:
            return np.zeros(0, np.int64)
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, bitorder="little", count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        return (high << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def to_bytes(self) -> bytes:
        return struct.pack("<4q", self.n, self.low_bits, len(self.low), len(self.high)) + self.low.tobytes() \
            + self.high.tobytes() + self.samples.astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> EliasFano:
        n, low_bits, low, high = struct.unpack_from("<4q", data)
        raw = np.frombuffer(data, np.uint8)
        return cls(n, low_bits, raw[32:32 + low], raw[32 + low:32 + low + high],
                   raw[32 + low + high:].view("<u4") if (len(raw) - low - high) % 4 == 0
                   and (32 + low + high) % 4 == 0 else np.frombuffer(raw[32 + low + high:].tobytes(), "<u4"))


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokeniser always begins anew in texts of single spaces.

    That is at a text's start, before a space, between a letter and a mark,
    and on both sides of a single line end.
    """
    first = data == 32
    first[1:] |= (LETTER[data[:-1]] & MARK[data[1:]]) | (VISIBLE[data[:-1]] & (data[1:] == 10))
    first[2:] |= VISIBLE[data[:-2]] & (data[1:-1] == 10) & VISIBLE[data[2:]]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(first)


class Encoder:
    """Whole texts to ids with a byte-level BPE file of the tokenizers library.

    Texts are cut where the library's pre-tokeniser cuts them in any case.
    Every distinct part goes through the library once; its ids are kept, for
    a bounded number of parts.  Texts with wider gaps, or with one of the
    vocabulary's special tokens, go through the library whole.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core has a task of its own
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, sizes = [np.zeros(0, np.uint32)], []
        for at in range(0, len(texts), LIBRARY_BATCH):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at:at + LIBRARY_BATCH], add_special_tokens=False)]
            sizes += map(len, found)
            flat.append(np.array(list(chain.from_iterable(found)), np.uint32))
        return np.concatenate(flat), np.array(sizes, np.int64)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Keep the ids of new parts; ``keys`` ascend."""
        ids, sizes = self._encode(texts)
        place = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.keys = np.insert(self.sizes, place, sizes), np.insert(self.keys, place, keys)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each; null and empty texts have none."""
        texts = pc.fill_null(texts, "")
        wide = pc.match_substring_regex(texts, f"  | $|{WHITE} {WHITE}")
        for token in self.special:
            wide = pc.or_(wide, pc.match_substring(texts, token))
        single = pc.if_else(wide, pa.scalar("", texts.type), texts)
        data, offsets = buffers(single)
        begin = part_starts(data, offsets)
        end = np.append(begin[1:], len(data))[:len(begin)]
        counts = np.diff(np.searchsorted(begin, offsets))
        keys = hash_spans(data, begin, end)
        order = np.argsort(keys)
        fresh = np.r_[True, keys[order][1:] != keys[order][:-1]][:len(order)]
        first, which = order[fresh], np.empty(len(order), np.int64)
        which[order] = np.cumsum(fresh) - 1
        distinct = keys[first]
        if len(self.keys) > KEPT_PARTS:
            self._forget()
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = self.keys[at] != distinct if len(self.keys) else np.ones(len(distinct), bool)
        if new.any():
            raw, own = data.tobytes(), first[new]
            self._learn(distinct[new], [raw[a:b].decode("utf-8") for a, b in zip(
                begin[own].tolist(), end[own].tolist(), strict=True)])
        at = np.searchsorted(self.keys, distinct)[which]
        starts, sizes, row, ids = self.starts[at], self.sizes[at], np.repeat(np.arange(len(texts)), counts), self.ids
        if (whole := np.flatnonzero(wide.to_numpy(zero_copy_only=False))).size:
            more, lengths = self._encode(texts.take(pa.array(whole)).to_pylist())
            starts = np.r_[starts, len(ids) + np.cumsum(lengths) - lengths]
            sizes, row, ids = np.r_[sizes, lengths], np.r_[row, whole], np.concatenate([ids, more])
            order = np.argsort(row, kind="stable")
            starts, sizes, row = starts[order], sizes[order], row[order]
        return ids[ranges(starts, sizes)], np.bincount(row, weights=sizes, minlength=len(texts)).astype(np.int64)


_ENCODERS: dict[int, Encoder] = {}


def load_encoder(tokenizer: str) -> Encoder:
    """The encoder of a tokenizer file, made once per Python worker, with the parts that it knows by then."""
    key = zlib.crc32(tokenizer.encode("utf-8"))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(tokenizer)
    return _ENCODERS[key]


def pack_shard(partition: int, number: int, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray,
               width: int) -> bytes:
    """One file's bytes; ``doc_ids`` ascend, nulls first."""
    known = doc_ids.drop_null().to_numpy()
    base = int(known[0]) if len(known) else 0
    ends, keys = EliasFano.of(np.cumsum(sizes)).to_bytes(), EliasFano.of(known - base).to_bytes()
    data = ids.astype(f"<u{width}").tobytes()
    return b"".join([MAGIC, HEADER.pack(partition, number, len(doc_ids), doc_ids.null_count, len(ids), width, base,
                                        len(ends), len(keys), len(data)), ends, keys, data])


def unpack_shard(data: bytes) -> tuple[tuple[int, int], list, EliasFano, np.ndarray]:
    """(partition, number), doc_ids, where each document ends, and the ids of one file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    partition, number, _, nulls, _, width, base, ends, keys, size = HEADER.unpack_from(data, 8)
    at = 8 + HEADER.size
    view = memoryview(data)
    bounds, known = EliasFano.from_bytes(view[at:at + ends]), EliasFano.from_bytes(view[at + ends:at + ends + keys])
    at += ends + keys
    if len(data) < at + size:
        raise ValueError("the token file is cut off")
    return (partition, number), [None] * nulls + (known.all() + base).tolist(), bounds, \
        np.frombuffer(view[at:at + size], f"<u{width}")


def _shards(tokenizer, end_id: int, shard_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, partition, number = load_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        keys: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            data = pack_shard(partition, number, pa.concat_arrays(keys), np.concatenate(sizes), np.concatenate(ids), width)
            keys.clear(), sizes.clear(), ids.clear()
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["shard"])

        for batch in batches:
            for part in blocks(batch["text"]):
                flat, n = encoder.encode(batch["text"][part])
                ends = np.cumsum(n)
                keys.append(batch["doc_id"][part])
                sizes.append(n + 1)
                ids.append(np.insert(flat.astype(f"u{width}"), ends, end_id))
                if sum(map(len, ids)) >= shard_ids:
                    yield shard()
                    number += 1
        if keys:
            yield shard()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending ``doc_id`` order.

    Texts are dealt out by ranges of ``doc_id`` and encoded where they land,
    so no task holds more than a range.  A shard is closed at ``shard_ids``
    ids.  Null and empty texts have the end id alone; rows without a
    ``doc_id`` come first; repeated rows are each written.  ``tokenizer`` is
    the text of a tokenizers JSON file.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    (rows.mapInArrow(_shards(shared, end_id, shard_ids), "shard binary")
     .select(F.col("shard").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).text(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch["content"]:
            if len(data.as_py()) == 0:
                continue
            (partition, number), doc_ids, bounds, ids = unpack_shard(data.as_py())
            ends = bounds.all()
            starts = np.r_[0, ends[:-1]]
            ids = ids.astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            n = len(doc_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([partition] * n, pa.int64()), pa.array([number] * n, pa.int64()), pa.array(doc_ids, pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(ends - starts, pa.int64()), pa.array(crc, pa.int64())],
                ["partition", "number", "doc_id", "start", "n_tokens", "ids_crc32"])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = [HEADER.unpack_from(memoryview(data.as_buffer()), 8) for data in batch["content"] if len(data.as_buffer())]
        yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in heads], pa.int64()) for k in (0, 1, 4)],
                                         ["partition", "number", "size"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start among all ids, number of ids and their CRC-32.

    The start counts the ids of all documents before it in all files: the
    sizes in the shards' headers, one row each, are summed in order.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    docs = files.mapInArrow(
        _documents, "partition long, number long, doc_id long, start long, n_tokens long, ids_crc32 long")
    sizes = files.mapInArrow(_sizes, "partition long, number long, size long")
    before = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("partition", "number", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return docs.join(shards, ["partition", "number"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_tokenizer(path: str) -> str:
    """The text of a tokenizers JSON file, read where the job starts."""
    with open(os.fspath(path), encoding="utf-8") as file:
        return file.read()
