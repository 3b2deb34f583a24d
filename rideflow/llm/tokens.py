"""Encode texts into SentencePiece ids and back, as shortest paths through a transducer.

The model is compiled into one weighted transducer over the normalised text:
normalisation marks spaces, each vocabulary piece is an arc that reads its
characters and writes its id, and each character outside the vocabulary is an
arc that writes its bytes. Composing the transducer with a text gives a graph
whose cheapest path (costs add up along a path, the least total wins) is the
encoding.

* A unigram model charges each arc its negative log probability.
* A byte-pair model asks for the pieces its merges would leave, not for the
  likeliest ones. Which pieces may follow each other settles that: two pieces
  that the merges would have cut differently can't be neighbours (their cost is
  infinite), and exactly one path through any text has no such pair.

Texts fall apart where no piece spans the cut, mostly before spaces, and the
paths of recent parts are remembered.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rideflow.llm.common import ready

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BYTE_PAIR = 1, 2
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED = 600_000
LONG_PART = 64
ID_BYTES = 4
ENDING = 3
# Compiled models by name, so that a worker keeps the paths it knows from task to task.
_RESIDENT: dict[str, Transducer] = {}


class Paths(dict):
    """Ids of the parts of texts met lately; those of a new part are found when it is looked up."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, part: str) -> bytes:
        found = self[part] = self.find(part)
        return found

    def forget(self) -> None:
        """Drop the oldest half."""
        for part in list(islice(self, len(self) // 2)):
            del self[part]


@dataclass
class Transducer:
    """A compiled model: pieces with their scores, byte arcs and the rules for spaces."""

    name: str
    pieces: list[str]
    kinds: list[int]
    scores: list[float]
    byte_pair: bool
    dummy_prefix: bool
    pairs: dict[bytes, bool] = field(default_factory=dict, repr=False)
    edges: dict[tuple[str, bool], list | None] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        keep = ("name", "pieces", "kinds", "scores", "byte_pair", "dummy_prefix")
        return {k: getattr(self, k) for k in keep} | {"pairs": {}, "edges": {}}

    @cached_property
    def paths(self) -> Paths:
        return Paths(self._finite_path if self.byte_pair else self._cheapest_path)

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds, strict=True)) if k == NORMAL}

    @cached_property
    def byte_ids(self) -> list[int]:
        found = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds, strict=True)) if k == BYTE}
        return [found[b] for b in range(256)]

    @cached_property
    def codes(self) -> dict[str, bytes]:
        """What the arc of each piece writes: its id."""
        return {piece: array("i", [number]).tobytes() for piece, number in self.ids.items()}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids))

    @cached_property
    def reach(self) -> dict[str, int]:
        """Length of the longest piece with a certain ending; other pieces are shorter than an ending."""
        found: dict[str, int] = {}
        for piece in self.ids:
            if len(piece) >= ENDING:
                found[piece[-ENDING:]] = max(len(piece), found.get(piece[-ENDING:], 0))
        return found

    @cached_property
    def byte_cost(self) -> float:
        """Cost of a character outside the vocabulary: more than that of any piece."""
        return 10.0 - min(self.scores)

    @cached_property
    def tied(self) -> set[float]:
        """Ranks that several pieces share."""
        return {-score for score, n in Counter(self.scores[i] for i in self.ids.values()).items() if n > 1}

    @cached_property
    def parts(self) -> re.Pattern:
        """Matches the parts of a normalised text that no piece spans.

        Cuts lie before spaces, around line ends, and after Latin letters that
        something else follows, each if no piece of the vocabulary crosses it.
        """
        def crossed(pattern: str) -> bool:
            return any(re.search(pattern, piece) for piece in self.ids)

        if crossed(f"[^{SPACE}]{SPACE}"):
            return re.compile(r"(?s:.+)")
        line = "" if crossed("\n") else "\n"
        lines = f"{line}+|" if line else ""
        if crossed(f"[{LATIN}][^{LATIN}]"):
            return re.compile(f"{lines}{SPACE}*[^{SPACE}{line}]+|{SPACE}+")
        return re.compile(f"{lines}{SPACE}*[^{SPACE}{line}{LATIN}]*[{LATIN}]+|{SPACE}*[^{SPACE}{line}{LATIN}]+|{SPACE}+")

    @cached_property
    def written(self) -> list[bytes]:
        """What each id stands for in the text; control ids stand for nothing."""
        def text(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[3:5], 16)])
            return b"" if kind == CONTROL else piece.replace(SPACE, " ").encode("utf-8")

        return [text(p, k) for p, k in zip(self.pieces, self.kinds, strict=True)]

    def _merged(self, text: str, whole: bool = True) -> list[str]:
        """The pieces that merging the best-ranked neighbours, leftmost first, leaves of a short text.

        Without ``whole``, the merge that would leave a single piece is not made.
        """
        parts = list(text)
        while whole or len(parts) > 2:
            ranked = [
                (-self.scores[self.ids[a + b]], i)
                for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ids
            ]
            if not ranked:
                return parts
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, piece: str, last: bool) -> list[tuple[str, float, float]] | None:
        """What stands at one end of a piece while it is merged: (part, rank it came with, rank that ended it).

        None if merges don't come in a strict order of ranks, as in runs of
        spaces, whose pieces share one score.
        """
        key = (piece, last)
        if key not in self.edges:
            found, part, ended = [], piece, math.inf
            while len(part) > 1:
                rank = -self.scores[self.ids[part]]
                halves = self._merged(part, whole=False)
                if rank in self.tied or rank >= ended or len(halves) != 2:
                    found = None
                    break
                found.append((part, rank, ended))
                part, ended = halves[last], rank
            if found is not None:
                found.append((part, -math.inf, ended))
            self.edges[key] = found
        return self.edges[key]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces together gives these two pieces back."""
        ends, starts = self._edge_of(left, True), self._edge_of(right, False)
        if ends is None or starts is None:
            return self._merged(left + right) == [left, right]
        # A merge across the cut happens if it ranks before those that end its two halves;
        # of equal ranks, the leftmost comes first.
        return not any(
            (number := self.ids.get(a + b)) is not None
            and -self.scores[number] < a_end and -self.scores[number] <= b_end
            and max(a_rank, b_rank) < min(a_end, b_end)
            for a, a_rank, a_end in ends for b, b_rank, b_end in starts
        )

    def _edge_of(self, piece: str, last: bool) -> list[tuple[str, float, float]] | None:
        return self._edge(piece, last) if piece in self.ids else [(piece, -math.inf, math.inf)]

    def _cheapest_path(self, text: str) -> bytes:
        """Ids on the path with the least total cost through a part of a text."""
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            ways = [
                (best[start][0] - self.scores[number], start)
                for start in range(max(0, end - self.longest), end)
                if (number := self.ids.get(text[start:end])) is not None
            ]
            if text[end - 1] not in self.ids:
                ways.append((best[end - 1][0] + self.byte_cost, end - 1))
            best.append(min(ways, default=(math.inf, 0)))
        return self._walk_back(text, [start for _, start in best])

    def _last_arc(self, text: str, end: int, last_id: Callable[[int], bytes]) -> int:
        """Start of the arc that ends the one path of finite cost to a place in the text.

        ``last_id`` gives the last id on the path to an earlier place.
        """
        codes, pairs = self.codes, self.pairs
        for start in range(max(0, end - self.reach.get(text[max(0, end - ENDING):end], ENDING - 1)), end):
            code = codes.get(text[start:end])
            if code is None:
                continue
            if not start:
                return start
            pair = last_id(start) + code
            if (follows := pairs.get(pair)) is None:
                before, number = array("i", pair)
                follows = pairs[pair] = self.kinds[before] == BYTE or self._may_follow(self.pieces[before], self.pieces[number])
            if follows:
                return start
        return end - 1

    def _finite_path(self, text: str) -> bytes:
        """Ids on the one path of a byte-pair model whose cost isn't infinite.

        It goes on from the path to an earlier place, and beginnings of words
        are common, so the paths to them are mostly known.
        """
        if len(text) > LONG_PART:
            starts = [0]
            for end in range(1, len(text) + 1):
                starts.append(self._last_arc(text, end, lambda at: self._written_ids(text[starts[at]:at])[-ID_BYTES:]))
            return self._walk_back(text, starts)
        paths = self.paths
        start = self._last_arc(text, len(text), lambda at: paths[text[:at]][-ID_BYTES:])
        return paths[text[:start]] + self._written_ids(text[start:]) if start else self._written_ids(text)

    def _written_ids(self, piece: str) -> bytes:
        """Id of a piece, or those of the bytes of a character outside the vocabulary."""
        return self.codes.get(piece) or array("i", [self.byte_ids[b] for b in piece.encode("utf-8")]).tobytes()

    def _walk_back(self, text: str, starts: list[int]) -> bytes:
        found, end = [], len(text)
        while end:
            found.append(self._written_ids(text[starts[end]:end]))
            end = starts[end]
        return b"".join(reversed(found))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; an empty text has none."""
        if not text:
            return np.empty(0, dtype=np.int32)
        if len(self.paths) >= REMEMBERED:
            self.paths.forget()
        if len(self.pairs) >= 2 * REMEMBERED:
            self.pairs.clear()
        marked = (" " * self.dummy_prefix + text).replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.paths.__getitem__, self.parts.findall(marked))), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; bytes that form no character give U+FFFD."""
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


def compile_model(path: str) -> Transducer:
    """Read a SentencePiece model with byte fallback and plain normalisation (no character map, spaces kept)."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        content = file.read()
    model.ParseFromString(content)
    rules, trained = model.normalizer_spec, model.trainer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError(f"{path}: only models that leave characters and spaces as they are can be compiled")
    if trained.model_type not in (UNIGRAM, BYTE_PAIR) or not trained.byte_fallback or trained.treat_whitespace_as_suffix:
        raise ValueError(f"{path}: a unigram or byte-pair model with byte fallback is needed")
    if any(p.type in (USER_DEFINED, UNUSED) for p in model.pieces):
        raise ValueError(f"{path}: user-defined and unused pieces are not supported")
    return Transducer(
        hashlib.sha256(content).hexdigest(), [p.piece for p in model.pieces], [p.type for p in model.pieces], [p.score for p in model.pieces],
        trained.model_type == BYTE_PAIR, rules.add_dummy_prefix,
    )


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def piece_ids(text: Column, model: Transducer) -> Column:
    """Ids of each text as an array; empty for a null or empty text."""
    def rows(texts: pa.Array) -> pa.Array:
        encode = _RESIDENT.setdefault(model.name, model).encode
        found = [encode(t or "") for t in texts.to_pylist()]
        offsets = np.concatenate(([0], np.cumsum([len(f) for f in found], dtype=np.int64))).astype(np.int32)
        values = np.concatenate([np.empty(0, dtype=np.int32), *found])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return F.arrow_udf(rows, "array<int>")(text)


def piece_text(ids: Column, model: Transducer) -> Column:
    """The text of each array of ids; null for null."""
    def rows(lists: pa.Array) -> pa.Array:
        decode = _RESIDENT.setdefault(model.name, model).decode
        return pa.array([decode(x.values.to_numpy()) if x.is_valid else None for x in lists], pa.string())

    return F.arrow_udf(rows, "string")(ids)


def encode_documents(docs: DataFrame, model: Transducer) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_ids`` for every row."""
    ready(docs.sparkSession)
    return docs.select("doc_id", piece_ids(F.col("text"), model).alias("ids")).select("doc_id", "ids", F.size("ids").alias("n_ids"))
