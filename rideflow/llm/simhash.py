"""SimHash near-duplicate detection over anchor points.

A text's fingerprint has 64 bits. To find all pairs that differ in at most
``max_bits`` bits, each half of a fingerprint is placed among anchors: the
code words of the binary Golay code, of which every 23-bit word has exactly
one within three bits. If two fingerprints differ in few bits, one half
differs in at most ``max_bits // 2``; then the anchor next to the one is
within three bits more of the other. So each fingerprint is sent to every
anchor within that reach, and compared there with those at home.

Nine bits of a half are left over by the code. Each of them that joins the
anchor's name halves the groups; more are used as the number of fingerprints
grows, and the result is the same with any number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.llm.common import ready
from rideflow.llm.components import components

SEED = 42
BLOCK = 1 << 16
GOLAY_BITS, GOLAY_CHECKS, GOLAY_RADIUS = 23, 11, 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SPARE_BITS = 32 - GOLAY_BITS
FINGERPRINTS_PER_SPARE_BIT = 1 << 22
ANCHORS_PER_TASK_GROUP = 32


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a whole text: A-Z in lower case, words between ASCII white space, ``shingle`` words at a time.

    A shorter text counts as one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), BLOCK):
        part = b"".join([digest(line[s:e], SEED) for s, e in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])])
        bits = np.unpackbits(np.frombuffer(part, dtype=np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(ends)).tobytes(), "big")


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number; a null text counts as an empty one."""
    def rows(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t or "", shingle) for t in texts.to_pylist()], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return F.arrow_udf(rows, "bigint")(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word modulo the generator: which coset of the code it lies in."""
    rest = words.copy()
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECKS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - GOLAY_CHECKS), 0)
    return rest


@cache
def _reach(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns of at most ``distance`` bits, ordered by coset, and where each coset starts."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(distance + 1) for bits in combinations(range(GOLAY_BITS), n)])
    coset = _syndrome(patterns)
    order = np.argsort(coset, kind="stable")
    return patterns[order], np.searchsorted(coset[order], np.arange((1 << GOLAY_CHECKS) + 1))


def _anchors(half: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and code word for every code word within ``distance`` of a row's first 23 bits."""
    words = half & ((1 << GOLAY_BITS) - 1)
    patterns, starts = _reach(distance)
    coset = _syndrome(words)
    counts = starts[coset + 1] - starts[coset]
    rows = np.repeat(np.arange(len(words)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows, words[rows] ^ patterns[starts[coset][rows] + within]


def _placed(prints: np.ndarray, max_bits: int, spare: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row number, anchor and whether it is the row's own, for all anchors in reach of each fingerprint."""
    slack = max_bits // 2
    for side in (0, 1):
        half = (prints >> np.uint64(32 * side)).astype(np.int64) & 0xFFFFFFFF
        extra = half >> GOLAY_BITS & ((1 << spare) - 1)
        home_rows, home = _anchors(half, GOLAY_RADIUS)
        own = np.empty(len(prints), dtype=np.int64)
        own[home_rows] = home
        for flips in range(min(slack, spare) + 1):
            rows, code = _anchors(half, GOLAY_RADIUS + slack - flips)
            for bits in combinations(range(spare), flips):
                name = (extra[rows] ^ sum(1 << b for b in bits)) << GOLAY_BITS | code
                yield rows, name << 1 | side, (code == own[rows]) & (not flips)


def _links(group: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """One link from each fingerprint to the smallest one it is connected with among these anchors."""
    ids, node = np.unique(group["id"].to_numpy(), return_inverse=True)
    prints, home = group["print"].to_numpy().view(np.uint64), group["home"].to_numpy()
    order = np.argsort(group["anchor"].to_numpy(), kind="stable")
    edges = np.flatnonzero(np.diff(group["anchor"].to_numpy()[order])) + 1
    root = np.arange(len(ids))
    for members in np.split(order, edges):
        hosts = members[home[members]]
        for i in range(0, len(hosts), 1024):
            for j in range(0, len(members), 4096):
                a, b = hosts[i:i + 1024], members[j:j + 4096]
                near = np.bitwise_count(prints[a][:, None] ^ prints[b][None, :]) <= max_bits
                x, y = np.nonzero(near)
                x, y = node[a[x]], node[b[y]]
                x, y = root[x], root[y]
                while (x != y).any():
                    # Only roots are pointed elsewhere, so that no tree loses a part.
                    np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
                    while (root[root] != root).any():
                        root = root[root]
                    x, y = root[x], root[y]
    linked = root != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row for each distinct fingerprint: ``id`` and ``print``.
    There is a chain of links between any two near fingerprints, not
    a link for every pair, so a group of many near ones stays small.
    """
    count = prints.count()
    spare = min(SPARE_BITS, max(0, (count // FINGERPRINTS_PER_SPARE_BIT).bit_length()))
    groups = 2 << (GOLAY_BITS - GOLAY_CHECKS + spare)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = batch.column(1).to_numpy(zero_copy_only=False)
            for rows, anchor, home in _placed(found.view(np.uint64), max_bits, spare):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows]), pa.array(found[rows]), pa.array(anchor), pa.array(home)],
                    names=["id", "print", "anchor", "home"],
                )

    placed = prints.select("id", "print").mapInArrow(place, "id long, print long, anchor long, home boolean")
    group = F.pmod(F.xxhash64("anchor"), F.lit(groups // ANCHORS_PER_TASK_GROUP))
    return placed.groupBy(group.alias("part")).applyInPandas(lambda g: _links(g, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest document id reachable over near fingerprints.

    Every row of ``docs`` gives one row. Null and empty texts share fingerprint
    0 and are linked like any other. Rows without ``doc_id`` get a fingerprint,
    but link nothing and have no component.
    """
    ready(docs.sparkSession)
    marked = docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")).checkpoint()
    prints = marked.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()
    groups = components(near_links(prints, max_bits))
    named = prints.join(groups, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    found = marked.join(named, "print", "left")
    return found.select("doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, *, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with the smallest id of each group of near duplicates, with all their columns.

    Of rows that repeat a ``doc_id`` one stays; rows without one all stay.
    """
    found = near_duplicates(docs, shingle=shingle, max_bits=max_bits)
    gone = found.where("doc_id != component_id").select("doc_id").distinct()
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    whole = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return whole
    single = whole.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return single.unionByName(whole.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
