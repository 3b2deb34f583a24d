"""Pack documents into sequences of one length, with related documents side by side.

Each document's token ids are hashed into a short vector of counts, and that is
projected to a few dimensions. A Hilbert curve through this space gives every
document a place near those of similar documents. All documents are laid end to
end in the order of the curve and cut every ``length`` tokens, so only the very
last sequence needs padding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rideflow.llm.common import ready
from rideflow.llm.pieces import REMEMBERED, Memory, byte_letters, distinct, tokenizer, vocabulary_file
from rideflow.operators.order import running_sum
from rideflow.session import new_work_dir

WORD_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
HASHED = 4096
DIMENSIONS, BITS = 4, 12
SEED = 11
ID_BYTES = 4
# Without U+0130: in lower case it ends in a mark, which belongs to the signs after it.
LATIN = "a-zß-öø-įı-ɏ"
LATIN_WORD = re.compile(f"[{LATIN}]+")
SIGN_AFTER_WORD = rf"([{LATIN}])([!-@\[-`{{-~])"
# A mark may form one character with a small letter but not with the capital; names of special tokens stay whole.
AS_WRITTEN = r"[A-Z]\p{M}|<\|"
LETTER_OF_BYTE = {byte: letter for letter, byte in byte_letters().items()}
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_RESIDENT: dict[str, Memory] = {}


@lru_cache(maxsize=1)
def directions() -> np.ndarray:
    """Fixed random directions onto which hashed vectors are projected."""
    return np.random.default_rng(SEED).standard_normal((HASHED, DIMENSIONS))


def project(ids: np.ndarray) -> np.ndarray:
    """Where a document lies: one coordinate of ``BITS`` bits per dimension.

    Frequent ids count by their logarithm. A projected unit vector has standard
    normal coordinates, so three deviations either way cover nearly all documents.
    """
    counts = np.bincount(ids % HASHED, minlength=HASHED)
    used = np.flatnonzero(counts)
    weights = np.log1p(counts[used])
    place = weights @ directions()[used] / max(np.linalg.norm(weights), 1.0)
    return np.clip((place + 3) / 6 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of coordinates (``bits`` bits each).

    From the coarsest bit to the finest, each half of the space is reflected or
    has two of its axes exchanged, so that the curve leaves one cell where it
    enters the next; the Gray code then puts the cells in order.
    """
    axes = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turned
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def word_memory(path: str) -> Memory:
    """Ids of words by the tokenizer at ``path``, which drops white space and lower-cases.

    A word of Latin letters needs no normalising or splitting.
    """
    model = tokenizer(path)
    merges = model.model

    def encode_letters(words: list[str]) -> list[bytes]:
        written = [w if w.isascii() else w.encode().decode("latin-1").translate(LETTER_OF_BYTE) for w in words]
        return [array("i", [token.id for token in merges.tokenize(w)]).tobytes() for w in written]

    def encode_others(words: list[str]) -> list[bytes]:
        found = model.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in words])
        stops, ids = [0, *np.searchsorted([start for start, _ in found.offsets], ends).tolist()], found.ids
        return [array("i", ids[i:j]).tobytes() for i, j in pairwise(stops)]

    def encode(words: list[str]) -> list[bytes]:
        small = list(map(str.lower, words))
        latin = [LATIN_WORD.fullmatch(w) is not None for w in small]
        letters = iter(encode_letters(list(compress(small, latin))))
        others = iter(encode_others([w for w, plain in zip(words, latin, strict=True) if not plain]))
        return [next(letters if plain else others) for plain in latin]

    return Memory(encode, 2 * REMEMBERED)


def separate(texts: pa.Array) -> pa.Array:
    """Texts with the same tokens but fewer different words between spaces: in small letters, with signs apart."""
    lines = pc.replace_substring(texts, "\n", " ")
    apart = pc.replace_substring_regex(pc.ascii_lower(lines), SIGN_AFTER_WORD, r"\1 \2")
    return pc.if_else(pc.match_substring_regex(texts, AS_WRITTEN), lines, apart)


def document_ids(texts: list[str | None], path: str) -> list[np.ndarray]:
    """Token ids of each text and the id that ends a document; a null text has only that."""
    memory = _RESIDENT.get(path) or _RESIDENT.setdefault(path, word_memory(path))
    cut = pc.split_pattern(separate(pa.array([t or "" for t in texts], pa.string())), " ")
    words, places = distinct(cut.values)
    known = memory.recall(words)
    stops = np.cumsum([0, *map(len, known)], dtype=np.int64) // ID_BYTES
    ids = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(known), dtype=np.int32)))
    laid = ids.take(places)
    ends = laid.offsets.to_numpy()[cut.offsets.to_numpy()].tolist()
    found = laid.values.to_numpy()
    return [np.append(found[i:j], np.int32(END_OF_DOCUMENT)) for i, j in pairwise(ends)]


def pack_documents(docs: DataFrame, path: str, length: int = 2048) -> DataFrame:
    """One row for each piece of a document in a sequence of ``length`` tokens.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``length`` and ``ids`` of the piece (32-bit little-endian); ``doc_tokens``;
    ``sequence_id``, and ``offset`` in that sequence. Every row of ``docs`` is
    packed: a repeated one again, a null or empty text as its end mark alone.
    """
    spark = ready(docs.sparkSession)
    texts = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = document_ids(batch.column(1).to_pylist(), path)
            points = np.array([project(ids) for ids in found], dtype=np.int64).reshape(-1, DIMENSIONS)
            # Ids of small vocabularies are stored in half the room.
            kinds = ["<u2" if ids.max() < 1 << 16 else "<u4" for ids in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(hilbert_keys(points, BITS)), pa.array(map(len, found), pa.int64()),
                pa.array([ids.astype(kind).tobytes() for ids, kind in zip(found, kinds, strict=True)], pa.binary()),
            ], ["doc_id", "curve", "doc_tokens", "packed"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    stored = new_work_dir(spark, "packing")
    encoded = texts.mapInArrow(encode, f"doc_id {kind}, curve long, doc_tokens long, packed binary")
    encoded.withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    tokens = spark.read.parquet(stored)
    order = [F.col("curve"), F.xxhash64("row")]
    starts = running_sum(tokens.select("row", "curve", "doc_tokens"), order, F.col("doc_tokens"), "begin").select("row", "begin")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, totals = (batch.column(i).to_numpy() for i in (1, 2))
            rows, parts = [], []
            for row, (begin, total, packed) in enumerate(zip(begins.tolist(), totals.tolist(), batch.column(3), strict=True)):
                ids = np.frombuffer(packed.as_buffer(), dtype=f"<u{len(packed.as_buffer()) // total}").astype("<u4")
                at = 0
                while at < total:
                    sequence, offset = divmod(begin + at, length)
                    size = min(length - offset, total - at)
                    rows.append(row)
                    parts.append((at, size, ids[at:at + size].tobytes(), total, sequence, offset))
                    at += size
            if not parts:
                continue
            columns = zip(*parts, strict=True)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    # Token ids stay where they are if the table of starts is small enough to send.
    placed = tokens.join(starts.hint("shuffle_hash"), "row").select("doc_id", "begin", "doc_tokens", "packed")
    return placed.mapInArrow(cut, f"doc_id {kind}, {PIECES}")


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return vocabulary_file(WORD_FILE)
