"""Packing documents into training sequences along a space-filling curve.

Each text becomes a hashed word vector, projected to a few dimensions. Sorted by
their place on a Hilbert curve through that space, similar texts lie next to
each other and end up in the same sequences.
"""

from __future__ import annotations

import array
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import id_and_text
from tablewright.llm.shingles import text_chunks, word_hashes

DIMENSIONS = 4
BITS = 12  # per dimension
_BUCKETS = 4096
# Known pieces are forgotten when they take more than this, each with so much for itself.
_CACHE_BYTES, _ENTRY_BYTES = 250_000_000, 200
# Characters encoded at a time, sorted into one task on average, and documents that show where tasks begin.
_CHUNK_CHARS, _TASK_CHARS, _SAMPLE_DOCS = 4_000_000, 8_000_000, 20_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``points`` (integers of ``bits`` bits) on the Hilbert curve through their space."""
    x = points.T.astype(np.int64).copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations and reflections of the finer cubes
        low = bit - 1
        for i in range(n):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[n - 1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_places(texts: pa.Array) -> np.ndarray:
    """The Hilbert key of each text's hashed word vector; texts without words get the middle of the space."""
    # The seed only fixes which directions the word vectors are projected on.
    projection = np.random.default_rng(7).standard_normal((_BUCKETS, DIMENSIONS))
    keys = []
    for _, data, offsets in text_chunks(texts):
        words, rows = word_hashes(data, offsets)
        sums = np.zeros((len(offsets) - 1, DIMENSIONS))
        some = np.flatnonzero(np.diff(rows))
        bucket = (words % np.uint64(_BUCKETS)).astype(np.int32)
        for d in range(DIMENSIONS if len(some) else 0):
            sums[some, d] = np.add.reduceat(projection[:, d][bucket], rows[some])
        sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        keys.append(hilbert_keys(((sums + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64), BITS))
    return np.concatenate(keys) if keys else np.zeros(0, np.int64)


def _byte_letters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordEncoder(dict):
    """Token ids of pieces of text between spaces, as little-endian 32-bit integers.

    The vocabulary splits at spaces and line breaks in any case, so a text's
    ids are those of its pieces in order. Each piece of a batch is looked up
    once. Words of letters only go to the merge model directly; everything else
    through the whole tokenizer.
    """

    def __init__(self, tokenizer_path: str, specials_as_text: bool = False):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.size = 0

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > 1 and piece[-1] in ".,:;!?" and piece[-2].isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]
        elif piece.isalpha() and piece.isascii():
            if not piece.islower():
                return self[piece.lower()]
            ids = array.array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
        elif piece.isalpha() and len(piece) < 100 and piece.islower() and unicodedata.is_normalized("NFC", piece) and all(c == c.lower() and c < "ɐ" for c in piece):
            ids = array.array("I", [t.id for t in self.model.tokenize("".join([self.letters[b] for b in piece.encode()]))]).tobytes()
        else:
            ids = array.array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        self.size += len(piece) + len(ids)
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text of a string array without nulls."""
        if self.size + _ENTRY_BYTES * len(self) > _CACHE_BYTES:
            self.clear()
            self.size = 0
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = pieces.flatten().dictionary_encode()
        found = [self[piece] for piece in coded.dictionary.to_numpy(zero_copy_only=False).tolist()]
        ids = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        codes = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        # Where each piece's ids lie in the list of all, counted on from its place in the text.
        shift = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], sizes[codes])
        ids = ids[shift + np.arange(len(shift))]
        offsets = pieces.offsets.to_numpy()
        cuts = ends[offsets - offsets[0]].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


_encoders: dict[tuple[str, bool], WordEncoder] = {}


class _Sequences:
    """Fills sequences of ``length`` ids one after the other and notes each document's pieces."""

    def __init__(self, length: int, first: int):
        self.length, self.number = length, first
        self.open: list[tuple] = []  # pieces of the sequence being filled: id, start, ids, tokens of the document
        self.filled = 0
        self.rows: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            size = min(self.length - self.filled, total - start)
            self.open.append((doc, start, ids[4 * start:4 * (start + size)], total))
            self.filled += size
            start += size
            if self.filled == self.length:
                self._close(self.length)

    def _close(self, size: int) -> None:
        """Write the first ``size`` open ids as a sequence."""
        offset, rest = 0, []
        for doc, start, ids, total in self.open:
            own = min(len(ids) // 4, size - offset)
            if own:
                self.rows.append((doc, start, own, ids[:4 * own], total, self.number, offset))
                offset += own
            if 4 * own < len(ids):
                rest.append((doc, start + own, ids[4 * own:], total))
        self.open = rest
        self.filled -= size
        self.number += 1

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        while self.filled:
            self._close(1 << (self.filled.bit_length() - 1))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's place on the curve; a hash of the id in the lowest bits spreads texts of the same place."""
    for batch in batches:
        place = curve_places(batch["text"]) << _TIE_BITS
        yield pa.RecordBatch.from_arrays([batch["id"], batch["text"], pc.add(batch["tie"], pa.array(place))], ["id", "text", "place"])


_TIE_BITS = 63 - DIMENSIONS * BITS


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", specials_as_text: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, neighbours on the curve together.

    Returns one row per piece of a document: the id; ``start``, its document's
    tokens before it; ``length``; ``ids``, its token ids as little-endian 32-bit
    integers; ``doc_tokens``, all tokens of the document with the closing
    ``end_id``; ``sequence_id`` and the piece's ``offset`` in that sequence.

    Null and empty texts have the closing id only. Sequences are full but for
    the last few of each partition, whose lengths are powers of two. Equal texts
    and repeated rows are packed each time and spread by a hash of the id, so no
    group of copies is too large for a task. A sample of at most about 20,000
    documents shows where on the curve each task begins, which has no effect on
    what is packed. Only one shuffle moves the texts; ids are made after it, as
    the tokenizer gives them. With ``specials_as_text``, the strings of special
    tokens that stand in a text are ordinary text.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    total = rows.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    rows = rows.withColumn("tie", F.pmod(F.xxhash64("id"), F.lit(1 << _TIE_BITS)))
    placed = f"id {id_type}, text string, place long"
    sample = (rows.sample(min(1.0, _SAMPLE_DOCS / max(total.docs, 1)), seed=1).mapInArrow(_places, placed)
              .select("place", F.length("text").alias("chars")).toArrow().sort_by("place"))
    # Tasks begin where the sample's characters pass equal shares.
    tasks = max(1, total.chars // _TASK_CHARS)
    chars = np.cumsum(sample["chars"].to_numpy() + 1)
    begins = np.unique(sample["place"].to_numpy()[np.searchsorted(chars, np.arange(1, tasks) * (chars[-1] / tasks))]) if len(chars) and tasks > 1 else np.zeros(0, np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _places(batches):
            yield batch.append_column("task", pa.array(np.searchsorted(begins, batch["place"].to_numpy(), "right").astype(np.int32)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = tokenizer_path, specials_as_text
        encoder = _encoders.get(key)
        if encoder is None:
            encoder = _encoders[key] = WordEncoder(*key)
        end = array.array("I", [end_id]).tobytes()
        sequences = _Sequences(length, TaskContext.get().partitionId() << 36)

        def written() -> pa.RecordBatch:
            columns = list(zip(*sequences.rows, strict=True)) or [[]] * 7
            sequences.rows = []
            types = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_arrow = pa.int64()
        for batch in batches:
            id_arrow = batch.schema.field("id").type
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
            row = 0
            while row < batch.num_rows:
                last = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + _CHUNK_CHARS)))
                for doc, ids in zip(batch["id"][row:last].to_pylist(), encoder.encode(batch["text"][row:last]), strict=True):
                    sequences.add(doc, ids + end)
                    if len(sequences.rows) >= 5000:
                        yield written()
                row = last
        sequences.finish()
        if sequences.rows:
            yield written()

    return (rows.mapInArrow(place, f"{placed}, task int").repartitionById(len(begins) + 1, "task").sortWithinPartitions("place").select("id", "text")
            .mapInArrow(pack, f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
