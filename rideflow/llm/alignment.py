"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes, so their end positions tell where
they can be cut together. Most stretches run one to one: the ends agree at a
constant shift between the two indexes, and doubling steps jump over them.
Where the ends part, the shorter side advances until they meet again; that
irregular group sets the shift for the next stretch. Both sides also end
together after each word, so words are aligned once and put together.

The last tokens of both sides in a group end together and are linked. They
hold the same text before that place, so one is an ending of the other: the
vocabularies alone say which pairs can ever be linked, and there are few.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.llm.common import ready
from rideflow.llm.pieces import Memory, byte_letters, tokenizer, vocabulary_file

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
ID_LIMIT = 1 << 24
NUMBER_BYTES = 4
HEADER = 3
TEXTS_AT_ONCE = 1000
REMEMBERED = 600_000
NUMERALS = 1 << 16
COMMA, BAR, SEMICOLON = range(3)
# Between two characters that aren't white space; no token of either vocabulary spans it.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
RARE_SPACE = re.compile(r"[^\S \n]")
GROUPS = "a_ids:array<int>,b_ids:array<int>,a_sizes:array<int>,b_sizes:array<int>"
_RESIDENT: dict[tuple[str, str], Pair] = {}


def cut(text: str) -> list[str]:
    """The words that, with a space between each two, form the text; a space beside other white space cuts nothing."""
    words = text.split(" ")
    mixed = "" in words or "\n " in text or " \n" in text or RARE_SPACE.search(text)
    return LONE_SPACE.split(text) if mixed else words


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Tokens of each side that end where no token of the other side does.

    ``a`` and ``b`` are the rising end positions of two token sequences over the
    same bytes, so their last entries agree.
    """
    a_inner, b_inner, at, shift, total = [], [], 0, 0, len(a)
    while at < total:
        if a[at] == b[at + shift]:
            at, step = at + 1, 2
            while a[at:at + step] == b[at + shift:at + shift + step] and at < total:
                at, step = at + step, 2 * step
            while step > 1 and at < total:
                step //= 2
                if a[at:at + step] == b[at + shift:at + shift + step]:
                    at += step
        else:
            other = at + shift
            while (left := a[at]) != (right := b[other]):
                if left < right:
                    a_inner.append(at)
                    at += 1
                else:
                    b_inner.append(other)
                    other += 1
            shift, at = other - at, at + 1
    return a_inner, b_inner


def group_sizes(total: int, inner: list[int]) -> np.ndarray:
    """How many tokens each group takes in turn."""
    return np.diff(np.delete(np.arange(1, total + 1, dtype=np.int32), inner), prepend=np.int32(0))


@dataclass
class Pair:
    """A byte-level tokenizer (a) and a SentencePiece model (b), given by their files."""

    a_path: str
    b_path: str

    def __reduce__(self):
        return Pair, (self.a_path, self.b_path)

    @cached_property
    def a(self):
        found = tokenizer(self.a_path)
        found.encode_special_tokens = True
        return found

    @cached_property
    def b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=self.b_path)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        letters, special = byte_letters(), self.a.get_added_tokens_decoder()
        words = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        return [w.encode() if i in special else bytes(map(letters.__getitem__, w)) for i, w in enumerate(words)]

    @cached_property
    def b_bytes(self) -> list[bytes]:
        model = self.b
        return [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array(list(map(len, side)), dtype=np.int64) for side in (self.a_bytes, self.b_bytes))

    @cached_property
    def linkable(self) -> np.ndarray:
        """All pairs of ids that can end together, as sorted codes (see ``code``)."""
        def by_bytes(side: list[bytes]) -> dict[bytes, list[int]]:
            found: dict[bytes, list[int]] = {}
            for number, word in enumerate(side):
                if word:
                    found.setdefault(word, []).append(number)
            return found

        a, b = by_bytes(self.a_bytes), by_bytes(self.b_bytes)
        longer_a = (code(x, y) for word, xs in a.items() for i in range(len(word)) for y in b.get(word[i:], ()) for x in xs)
        longer_b = (code(x, y) for word, ys in b.items() for i in range(len(word)) for x in a.get(word[i:], ()) for y in ys)
        return np.unique(np.fromiter(chain(longer_a, longer_b), dtype=np.int64))

    @cached_property
    def memory(self) -> Memory:
        return Memory(self._aligned_words, REMEMBERED)

    def _aligned_words(self, words: list[str]) -> list[bytes]:
        """Four lists for words that each follow a space: ids of both sides, and how many of them each group holds.

        Three numbers come first: the lengths of both lists of ids, and that of the
        other two. They are 0 for a word that doesn't decode to itself.
        """
        whole = [(" " + w).encode() for w in words]
        ends = np.cumsum(list(map(len, whole)), dtype=np.int64)
        a_ids = np.array(self.a.encode_batch_fast(["".join(" " + w for w in words)], add_special_tokens=False)[0].ids, dtype=np.int32)
        a_stops = np.searchsorted(np.cumsum(self.lengths[0][a_ids]), ends, side="right")
        b_lists = self.b.encode(words, num_threads=1)
        b_ids = np.fromiter(chain.from_iterable(b_lists), dtype=np.int32)
        b_stops = np.cumsum(list(map(len, b_lists)), dtype=np.int64)
        sides, totals = [a_ids, b_ids], [np.diff(stops, prepend=0) for stops in (a_stops, b_stops)]
        text_of_all = b"".join(whole)
        if not all(len(ids) and np.array_equal(np.cumsum(lengths[ids])[stops - 1], ends) and b"".join(map(written.__getitem__, ids.tolist())) == text_of_all
                   for written, lengths, ids, stops in zip((self.a_bytes, self.b_bytes), self.lengths, sides, (a_stops, b_stops), strict=True)):
            sound = np.ones(len(words), dtype=bool)
            for written, ids, stops in zip((self.a_bytes, self.b_bytes), sides, (a_stops, b_stops), strict=True):
                spelt = list(map(written.__getitem__, ids.tolist()))
                sound &= [b"".join(spelt[i:j]) == text for text, (i, j) in zip(whole, pairwise([0, *stops.tolist()]), strict=True)]
            sides = [ids[np.repeat(sound, total)] for ids, total in zip(sides, totals, strict=True)]
            totals = [total * sound for total in totals]
        # Both sides end together after each word, so no group holds parts of two words.
        inner = inner_tokens(*(np.cumsum(lengths[ids]).tolist() for lengths, ids in zip(self.lengths, sides, strict=True)))
        sizes = [group_sizes(len(ids), found) for ids, found in zip(sides, inner, strict=True)]
        groups = np.diff(np.searchsorted(np.cumsum(sizes[0]), np.cumsum(totals[0]), side="right"), prepend=0)
        return _joined([*totals, groups], [*sides, *sizes], [*totals, groups, groups])

    def align(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides, and how many of them each group holds: four lists for all texts, each with the places where a text's part begins or ends."""
        words = [cut(t) if t else [] for t in texts]
        each = list(chain.from_iterable(words))
        # Each new word gets the next number.
        once = defaultdict(count().__next__)
        at = np.fromiter(map(once.__getitem__, each), dtype=np.int64, count=len(each))
        known = self.memory.recall(list(once))
        numbers = np.frombuffer(b"".join(known), dtype=np.int32)
        at = (np.cumsum([0, *map(len, known)]) // NUMBER_BYTES)[at]
        cuts = np.cumsum([0, *map(len, words)])
        broken = np.diff(np.concatenate(([0], np.cumsum(numbers[at] == 0)))[cuts]) > 0
        if broken.any():
            kept = np.where(broken, 0, np.diff(cuts))
            at, cuts = at[np.repeat(~broken, np.diff(cuts))], np.concatenate(([0], np.cumsum(kept)))
        a, b, groups = (numbers[at + i].astype(np.int64) for i in range(HEADER))
        found, start = [], at + HEADER
        for total in (a, b, groups, groups):
            found.append((numbers[_places(start, total)], np.concatenate(([0], np.cumsum(total)))[cuts]))
            start = start + total
        return found


def _places(starts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after another."""
    ends = np.cumsum(totals)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + totals, totals)


def _joined(header: list[np.ndarray], lists: list[np.ndarray], totals: list[np.ndarray]) -> list[bytes]:
    """For each word, its number of each ``header`` and then its part of each list; ``totals`` tell how long the parts are."""
    stops = np.cumsum(sum(totals) + len(header))
    start = np.concatenate(([0], stops[:-1]))
    numbers = np.empty(stops[-1], dtype=np.int32)
    for column in header:
        numbers[start] = column
        start = start + 1
    for values, total in zip(lists, totals, strict=True):
        numbers[_places(start, total)] = values
        start = start + total
    content = numbers.tobytes()
    return [content[i:j] for i, j in pairwise([0, *(NUMBER_BYTES * stops).tolist()])]


def code(a_id, b_id):
    """One number for a pair of ids."""
    return a_id * ID_LIMIT + b_id


def default_pair() -> Pair:
    """The byte-level and the SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return Pair(vocabulary_file(BYTE_FILE), vocabulary_file(PIECE_FILE))


def resident(pair: Pair) -> Pair:
    """The worker's own copy, which keeps the words it knows from task to task."""
    return _RESIDENT.setdefault((pair.a_path, pair.b_path), pair)


def aligned(texts: pa.Array, pair: Pair) -> pa.StructArray:
    """The ids of both sides for each text, and the numbers of them that its groups take in turn."""
    found = resident(pair).align(texts.to_pylist())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values)) for values, cuts in found], ["a_ids", "b_ids", "a_sizes", "b_sizes"])


def link_places(found: pa.StructArray, pair: Pair) -> pa.ListArray:
    """Place in ``pair.linkable`` of the two ids that end each group, for each row of groups."""
    a_ids, b_ids, a_sizes, b_sizes = found.flatten()
    # Groups use up all ids of a row, so the ends can be counted through all rows.
    a, b = (ids.flatten().to_numpy()[np.cumsum(sizes.flatten().to_numpy(), dtype=np.int64) - 1].astype(np.int64)
            for ids, sizes in ((a_ids, a_sizes), (b_ids, b_sizes)))
    places = np.searchsorted(resident(pair).linkable, code(a, b)).astype(np.int32)
    offsets = a_sizes.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), pa.array(places))


def links(groups: Column, pair: Pair) -> Column:
    """``link_places`` of a column of groups."""
    def rows(found: pa.Array) -> pa.Array:
        return link_places(found, pair)

    return F.arrow_udf(rows, "array<int>")(groups)


def written_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """The groups as text: ``a1,a2|b1;a3|b2,b3`` for two groups, with ids as decimal numbers."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    ids = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
    after = np.full(len(ids), COMMA)
    # In the text, the tokens of a follow those of b in all earlier groups, and the other way round.
    ids[np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_ids
    ids[np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)] = b_ids
    after[a_ends + b_ends - b_sizes - 1] = BAR
    after[a_ends + b_ends - 1] = SEMICOLON
    return "".join(map(numerals(3 * max(int(ids.max(initial=0)) + 1, NUMERALS)).__getitem__, (3 * ids + after).tolist()))[:-1]


@lru_cache(maxsize=2)
def numerals(total: int) -> list[str]:
    """Each number followed by each of the three signs."""
    return [f"{number}{sign}" for number in range(total // 3) for sign in ",|;"]


def digests(found: pa.StructArray) -> pa.StringArray:
    """SHA-256 of ``written_groups`` in hexadecimal digits; an empty string for a text without tokens."""
    fields = [found.field(i) for i in range(4)]
    texts = (written_groups(*(f[row].values.to_numpy() for f in fields)) for row in range(len(found)))
    return pa.array([sha256(t.encode()).hexdigest() if t else "" for t in texts], pa.string())


def group_digest(groups: Column) -> Column:
    """``digests`` of a column of groups."""
    def rows(found: pa.Array) -> pa.Array:
        return digests(found)

    return F.arrow_udf(rows, "string")(groups)


def link_counts(linked: DataFrame, pair: Pair) -> tuple[np.ndarray, np.ndarray]:
    """How often each pair of ``pair.linkable`` is linked in all rows of ``links``, and whether no other is more often for its b id.

    The vocabularies bound the number of pairs, whatever the number of texts.
    """
    counted = linked.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()
    counts = np.zeros(len(pair.linkable), dtype=np.int64)
    counts[counted["link"].to_numpy()] = counted["count"].to_numpy()
    b_ids = pair.linkable % ID_LIMIT
    highest = np.zeros(b_ids.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(highest, b_ids, counts)
    return counts, counts == highest[b_ids]


def with_link_counts(linked: DataFrame, pair: Pair) -> DataFrame:
    """Add ``count_sum``, the counts of a row's ``links`` over all rows, and ``n_best``, how many links are their b id's most frequent."""
    counts, best = link_counts(linked, pair)

    def rows(found: pa.Array) -> pa.Array:
        each = [row.values.to_numpy() for row in found]
        sums = pa.array([int(counts[row].sum()) for row in each], pa.int64())
        return pa.StructArray.from_arrays([sums, pa.array([int(best[row].sum()) for row in each], pa.int64())], ["sum", "best"])

    added = F.arrow_udf(rows, "struct<sum:bigint,best:bigint>")("links")
    return linked.withColumn("_counts", added).withColumns({"count_sum": F.col("_counts.sum"), "n_best": F.col("_counts.best")}).drop("_counts")


def align_documents(docs: DataFrame, pair: Pair, derive: dict[str, tuple[str, Callable[[pa.StructArray], pa.Array]]] | None = None) -> DataFrame:
    """``doc_id`` and ``groups`` for every row, in any number of repeats.

    ``groups`` holds the ids of both sides, ``a_ids`` and ``b_ids``, and how many of
    them each group takes in turn, ``a_sizes`` and ``b_sizes``. The first side
    encodes the text behind a space, the second adds that space itself. All
    four are empty for a text that is null or empty, or that either vocabulary
    can't give back (as with U+2581, which stands for a space).

    Groups take several times the room of their text. ``derive`` names columns to
    return in their place, each with its type and what makes it from the groups.
    """
    columns = derive or {"groups": (f"struct<{GROUPS}>", lambda found: found)}
    ready(docs.sparkSession)
    texts = docs.select("doc_id", "text")

    def rows(batches):
        for batch in (whole.slice(start, TEXTS_AT_ONCE) for whole in batches for start in range(0, len(whole), TEXTS_AT_ONCE)):
            found = aligned(batch.column(1), pair)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(make(found) for _, make in columns.values())], ["doc_id", *columns])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(rows, ", ".join([f"doc_id {kind}", *(f"{name} {made}" for name, (made, _) in columns.items())]))
