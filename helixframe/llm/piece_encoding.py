"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

Merges never join a space mark to the symbol before it (no piece has one
behind another character), so a text falls into units that begin with their
space marks, and equal units have equal ids.  The distinct units of a batch
are encoded together: all their symbols lie in one flat array, each round
finds every unit's best pair, merges it and compacts the array, and units
without a pair left are finished.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.text import blocks, buffers, ranges
from helixframe.session import ship_package

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NO_PAIR = np.iinfo(np.int32).max
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _one_mark_a_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("helixframe.bytes", _one_mark_a_byte)


class PieceModel:
    """Tables of one SentencePiece BPE model with byte fallback.

    Symbols are piece ids; characters that are no piece have numbers from
    ``n`` on while a batch is encoded and end up as their UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb2

        proto = pb2.ModelProto()
        proto.ParseFromString(model)
        normal = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or normal.precompiled_charsmap \
                or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
            raise ValueError("the model must be BPE with byte fallback, identity normalisation and a dummy prefix")
        pieces = list(proto.pieces)
        self.n = len(pieces)
        self.begin, self.end = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        self.ids = {p.piece: i for i, p in enumerate(pieces) if p.type == NORMAL}
        if any(SPACE in p.strip(SPACE) or p.endswith(SPACE) and p.strip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that reach across words")
        self.byte_ids = np.zeros(256, np.int32)
        surface = []
        for i, p in enumerate(pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                surface.append(bytes([int(p.piece[3:5], 16)]))
            else:
                surface.append({CONTROL: b"", UNKNOWN: proto.trainer_spec.unk_surface.encode()}.get(
                    p.type, p.piece.replace(SPACE, " ").encode()))
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array([len(s) for s in surface], np.int64)
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size
        self.spaced = np.array([p.type == NORMAL and p.piece.startswith(SPACE) for p in pieces])
        self.control = np.array([p.type == CONTROL for p in pieces])

        scores = np.array([p.score for p in pieces], np.float32)
        order, rank = np.unique(-scores, return_inverse=True)
        ties = np.bincount(rank[[i for i in self.ids.values()]], minlength=len(order)) > 1
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.n + right] = i
        self._index_pairs(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32))
        self.pair_rank = np.where(self.pair_piece < 0, NO_PAIR, rank[self.pair_piece]).astype(np.int32)
        self.tied = ties
        codes = [(ord(p), i) for p, i in self.ids.items() if len(p) == 1]
        self.char_ids = np.full(0x110000, -1, np.int32)
        self.char_ids[[c for c, _ in codes]] = [i for _, i in codes]

    def _index_pairs(self, keys: np.ndarray, pieces: np.ndarray) -> None:
        """A hash table over arrays; a key lies at its slot or at one of the next few."""
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.pair_keys = np.full(1 << self.bits, -1, np.int64)
        self.pair_piece = np.full(1 << self.bits, -1, np.int32)
        at = self._slot(keys)
        while len(keys):
            free = self.pair_keys[at] < 0
            self.pair_keys[at[free]] = keys[free]
            placed = self.pair_keys[at] == keys
            self.pair_piece[at[placed]] = pieces[placed]
            keys, pieces, at = keys[~placed], pieces[~placed], (at[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; ``NO_PAIR`` where the two make no piece."""
        keys = np.where((left < self.n) & (right < self.n), left.astype(np.int64) * self.n + right, -1)
        at = self._slot(keys)
        there = self.pair_keys[at]
        open_ = np.flatnonzero((there != keys) & (there >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & ((1 << self.bits) - 1)
            there = self.pair_keys[at[open_]]
            open_ = open_[(there != keys[open_]) & (there >= 0)]
        # an empty slot says no pair; keys of -1 end in one too
        return self.pair_rank[at], self.pair_piece[at]

    def encode_units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every unit, all in a row, and the number of ids of each."""
        lengths = pc.utf8_length(units).to_numpy(zero_copy_only=False).astype(np.int64)
        data, _ = buffers(units)
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.char_ids[codes].astype(np.int64)
        symbols = np.where(symbols < 0, codes + self.n, symbols)
        unit = np.repeat(np.arange(len(units)), lengths)
        done_symbols, done_units = [], []
        rank, piece = self._pairs(symbols, unit)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            best = np.minimum.reduceat(rank, first)
            alive = best != NO_PAIR
            size = np.diff(np.r_[first, len(unit)])
            if not alive.all():
                keep = np.repeat(alive, size)
                done_symbols.append(symbols[~keep])
                done_units.append(unit[~keep])
                symbols, unit, rank, piece = symbols[keep], unit[keep], rank[keep], piece[keep]
                best, size = best[alive], size[alive]
                if not len(symbols):
                    break
            symbols, unit, rank, piece = self._merge(symbols, unit, rank, piece, best, size)
        if not done_symbols:
            return np.zeros(0, np.int32), np.zeros(len(units), np.int64)
        symbols, unit = np.concatenate(done_symbols), np.concatenate(done_units)
        order = np.argsort(unit, kind="stable")
        return self._with_bytes(symbols[order], unit[order], len(units))

    def _pairs(self, symbols: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol, the rank and piece of it and the next one of its unit."""
        rank, piece = np.full(len(symbols), NO_PAIR, np.int32), np.full(len(symbols), -1, np.int32)
        if len(symbols) > 1:
            rank[:-1], piece[:-1] = self.look_up(symbols[:-1], symbols[1:])
            rank[:-1][unit[1:] != unit[:-1]] = NO_PAIR
        return rank, piece

    def _merge(self, symbols, unit, rank, piece, best, size):
        """One round: each unit's best pair becomes one symbol.

        All places of the pair merge at once, leftmost first where they
        overlap.  Where a merge makes a pair that would come before the
        remaining places, or where several pieces share a score, only the
        unit's leftmost place merges, as merging one by one would do.
        """
        owner = np.repeat(np.arange(len(best)), size)
        at = np.flatnonzero(rank == best[owner])
        # in a run of overlapping places, every second one can't merge
        run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
        at = at[place % 2 == 0]
        made, own = piece[at].astype(np.int64), owner[at]
        merged = symbols.copy()
        merged[at] = made
        gone = np.zeros(len(symbols), bool)
        gone[at + 1] = True
        # the neighbours as they are when leftmost places merge first
        back = at - 1
        back = np.where((back >= 0) & gone[back], back - 1, back)
        has_back = (back >= 0) & (owner[np.maximum(back, 0)] == own)
        on = np.minimum(at + 2, len(symbols) - 1)
        has_on = (at + 2 < len(symbols)) & (owner[on] == own)
        back_rank = np.where(has_back, self.look_up(merged[np.maximum(back, 0)], made)[0], NO_PAIR)
        on_rank = np.where(has_on, self.look_up(made, symbols[on])[0], NO_PAIR)
        early = (np.minimum(back_rank, on_rank) <= best[own]) | self.tied[best[own]]
        if early.any():
            single = np.zeros(len(best), bool)
            single[own[early]] = True
            leftmost = np.r_[True, own[1:] != own[:-1]]
            keep = leftmost | ~single[own]
            at, made = at[keep], made[keep]
            merged = symbols.copy()
            merged[at] = made
            gone = np.zeros(len(symbols), bool)
            gone[at + 1] = True
        stay = ~gone
        place = np.cumsum(stay) - 1
        at = place[at]
        symbols, unit, rank, piece = merged[stay], unit[stay], rank[stay], piece[stay]
        near = np.zeros(len(symbols), bool)
        near[at] = near[at[at > 0] - 1] = True
        changed = np.flatnonzero(near)
        after = np.minimum(changed + 1, len(symbols) - 1)
        new_rank, new_piece = self.look_up(symbols[changed], symbols[after])
        new_rank[(unit[after] != unit[changed]) | (after == changed)] = NO_PAIR
        rank[changed], piece[changed] = new_rank, new_piece
        return symbols, unit, rank, piece

    def _with_bytes(self, symbols: np.ndarray, unit: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece become the ids of their UTF-8 bytes."""
        other = np.flatnonzero(symbols >= self.n)
        if len(other):
            texts = [chr(c).encode("utf-8") for c in (symbols[other] - self.n).tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[other] = [len(t) for t in texts]
            starts = np.cumsum(sizes) - sizes
            symbols, unit = np.repeat(symbols, sizes), np.repeat(unit, sizes)
            symbols[ranges(starts[other], sizes[other])] = self.byte_ids[np.frombuffer(b"".join(texts), np.uint8)]
        return symbols.astype(np.int32), np.bincount(unit, minlength=n)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row with begin and end ids, and n + 1 offsets of the texts.

        Null and empty texts have the begin and end ids alone.
        """
        texts = pc.fill_null(texts, "")
        marked = pc.binary_join_element_wise(pa.scalar(""), pc.replace_substring(texts, " ", SPACE), SPACE)
        odd = pc.match_substring_regex(marked, f"{SPACE}({SPACE}|$)").to_numpy(zero_copy_only=False)
        empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        # the usual text has single spaces between words: every part is a unit
        plain = pc.split_pattern(pc.if_else(pa.array(odd | empty), pa.scalar(SPACE), marked), SPACE)
        units = pc.binary_join_element_wise(pa.scalar(""), pc.list_flatten(plain), SPACE)
        counts = pc.list_value_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
        keep = np.ones(len(units), bool)
        keep[np.cumsum(counts) - counts] = False  # before the first mark there is nothing
        counts -= 1
        drop = np.flatnonzero(odd | empty)
        if len(drop):
            keep &= ~np.repeat(odd | empty, counts + 1)
            counts[drop] = 0
        units = units.filter(pa.array(keep))
        row = np.repeat(np.arange(len(texts)), counts)
        if (rest := np.flatnonzero(odd & ~empty)).size:
            found = [UNIT.findall(t) for t in marked.take(pa.array(rest)).to_pylist()]
            units = pa.concat_arrays([units, pa.array([u for f in found for u in f], units.type)])
            row = np.r_[row, np.repeat(rest, [len(f) for f in found])]
            order = np.argsort(row, kind="stable")
            units, row = units.take(pa.array(order)), row[order]
        coded = pc.dictionary_encode(units)
        ids, starts, sizes = self._distinct(coded.dictionary)
        index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        per_unit = sizes[index]
        flat = ids[ranges(starts[index], per_unit)]
        n_ids = np.bincount(row, weights=per_unit, minlength=len(texts)).astype(np.int64) + 2
        bounds = np.r_[0, np.cumsum(n_ids)]
        out = np.empty(bounds[-1], np.int32)
        inner = np.ones(bounds[-1], bool)
        inner[bounds[:-1]] = inner[bounds[1:] - 1] = False
        out[inner] = flat
        out[bounds[:-1]], out[bounds[1:] - 1] = self.begin, self.end
        return out, bounds

    def _distinct(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct units, with each one's start and number."""
        if len(units) == 0:
            none = np.zeros(0, np.int64)
            return np.zeros(0, np.int32), none, none
        ids, sizes = self.encode_units(units)
        return ids, np.cumsum(sizes) - sizes, sizes

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of each row of ids; one space before the first word is dropped."""
        sizes = self.surface_size[ids]
        data = self.surface[ranges(self.surface_start[ids], sizes)]
        ends = np.r_[0, np.cumsum(sizes)][bounds]
        # the first id of each row that isn't a control id
        first = np.flatnonzero(~self.control[ids])
        at = np.searchsorted(first, bounds[:-1])
        lead = first[np.minimum(at, max(len(first) - 1, 0))] if len(first) else np.zeros(len(at), np.int64)
        skip = (at < len(first)) & (lead < bounds[1:]) & (self.spaced[ids[lead]] if len(ids) else False)
        raw = data.tobytes()
        return [raw[a + s:b].decode("utf-8", "helixframe.bytes")
                for a, b, s in zip(ends[:-1].tolist(), ends[1:].tolist(), skip.astype(int).tolist(), strict=True)]


_MODELS: dict[str, PieceModel] = {}


def load_model(model: bytes) -> PieceModel:
    """The tables of a model, built once per Python worker."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _MODELS:
        _MODELS[key] = PieceModel(model)
    return _MODELS[key]


def read_model(path: str) -> bytes:
    """A model file's bytes, read where the job starts; tasks get them with their function."""
    with open(path, "rb") as file:
        return file.read()


def _encode(column: str, ids: str, model, decoded: str | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = load_model(model.value)
        for batch in batches:
            for part in blocks(batch[column], 8 << 20 if decoded is None else 2 << 20):
                rows = batch.slice(part.start, part.stop - part.start)
                flat, bounds = tables.encode(rows[column])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat))
                columns, names = [*rows.columns, lists], [*rows.schema.names, ids]
                if decoded is not None:
                    columns.append(pa.array(tables.decode(flat, bounds), pa.string()))
                    names.append(decoded)
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def _decode(ids: str, column: str, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = load_model(model.value)
        for batch in batches:
            lists = pc.fill_null(batch[ids], [])
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
            texts = tables.decode(flat, np.r_[0, np.cumsum(sizes)].astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, column])
    return run


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """Add column ``ids``: each whole text's piece ids with begin and end ids.

    With ``decoded``, a column of that name holds the text that the ids stand
    for, made in the same step.  Null and empty texts get the begin and end
    ids alone.  ``docs`` must not have columns of these names yet.
    """
    if {ids, decoded} & set(docs.columns):
        raise ValueError(f"the documents already have a column {ids} or {decoded}")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {ids: F.lit(None).cast("array<int>")} | ({decoded: F.lit(None).cast("string")} if decoded else {})
    return docs.mapInArrow(_encode(text, ids, shared, decoded), docs.withColumns(added).schema)


def decode_ids(rows: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text``: what each list of piece ids stands for; null lists give empty texts."""
    if text in rows.columns:
        raise ValueError(f"the rows already have a column {text}")
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    schema = rows.select("*", F.lit(None).cast("string").alias(text)).schema
    return rows.mapInArrow(_decode(ids, text, shared), schema)


def _digests(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = load_model(model.value)
        for batch in batches:
            for part in blocks(batch["text"], 8 << 20):
                ids, bounds = tables.encode(batch["text"][part])
                raw, sha = memoryview(ids.astype("<u4")).cast("B"), hashlib.sha256
                ends = (4 * bounds).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], pa.array(np.diff(bounds), pa.int64()),
                     pa.array([sha(raw[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]),
                     pa.array([sha(t.encode("utf-8")).hexdigest() for t in tables.decode(ids, bounds)])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number and checksum of each whole text's ids, and checksum of the text they decode to.

    Encodes and decodes as ``encode_texts`` and ``decode_ids`` do, in one
    pass that keeps the ids in the task.  The ids are hashed as little-endian
    unsigned 32-bit integers, the text as UTF-8, both with SHA-256.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _digests(shared), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
