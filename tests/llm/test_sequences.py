"""Aligned tokenizers, packed sequences and resampled documents against plain restatements."""

import math
import os
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rideflow.llm import alignment, packing, resampling
from rideflow.llm.pieces import Memory, byte_letters
from rideflow.operators.order import running_sum

# Made-up texts with everything that tokenizers treat apart.
TEXTS = [
    None, "", " ", "  ", "word", "two words", " leads", "trails ", "a  b", "line\nnext", "line \n next", "tab\t x", "\n", "a\x1c b", "x  y",
    "It's we'll 'tis", "<|endoftext|> and <s> stay", "one▁mark", "null\x00byte", "émigré naïve Ünï", "東京 は 大きい", "👩‍👩‍👧 family", "é combined",
    "ΟΔΟΣ ΣΑΣ", "İstanbul, ƀɏ! ŉ Straße, ÀÉ; ǅ K", "1234 56,7.8", "unbelievable, really... (yes)", "unbelievable, really... (yes)", "the cat sat on the mat " * 400, "x" * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", -1) for i, t in enumerate(TEXTS)] + [(None, "no id here", "extra", -1), (4, "word", "extra", -1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, groups string, row int").repartition(3)


def test_alignment_equals_comparing_all_ends(docs):
    pair = alignment.default_pair()
    a, b, letters = pair.a, pair.b, byte_letters()
    found = alignment.align_documents(docs, pair).select("*", alignment.group_digest(F.col("groups")).alias("digest"))
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(TEXTS) + 2
    for doc_id, text in enumerate(TEXTS):
        ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        words = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]], [
            bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids[1], map(b.id_to_piece, ids[1]), strict=True)]
        whole, groups = (" " + (text or "")).encode(), rows[doc_id].groups
        if not text or any(b"".join(w) != whole for w in words):
            assert groups.a_ids == groups.b_ids == groups.a_sizes == groups.b_sizes == [] and rows[doc_id].digest == ""
            continue
        assert (groups.a_ids, groups.b_ids) == ids
        ends = [np.cumsum(list(map(len, w))).tolist() for w in words]
        shared = sorted(set(ends[0]) & set(ends[1]))
        cuts = [[0] + [e.index(s) + 1 for s in shared] for e in ends]
        assert [groups.a_sizes, groups.b_sizes] == [[y - x for x, y in pairwise(c)] for c in cuts]
        text_form = ";".join("|".join(",".join(map(str, side[x:y])) for side, (x, y) in zip(ids, spans, strict=True))
                             for spans in zip(pairwise(cuts[0]), pairwise(cuts[1]), strict=True))
        assert rows[doc_id].digest == sha256(text_form.encode()).hexdigest()


def test_columns_derived_while_aligning_equal_those_made_from_groups(docs):
    pair = alignment.default_pair()
    derived = alignment.align_documents(docs, pair, {
        "digest": ("string", alignment.digests), "links": ("array<int>", lambda found: alignment.link_places(found, pair))})
    groups = alignment.align_documents(docs, pair)
    later = groups.select("doc_id", alignment.group_digest(F.col("groups")).alias("digest"), alignment.links(F.col("groups"), pair).alias("links"))
    assert derived.columns == later.columns
    assert sorted(derived.collect(), key=repr) == sorted(later.collect(), key=repr)


def test_known_words_are_not_aligned_again(monkeypatch):
    pair, asked = alignment.default_pair(), []
    found = alignment.inner_tokens
    monkeypatch.setattr(alignment, "inner_tokens", lambda a, b: asked.append(len(a)) or found(a, b))
    once = [values.tolist() for values, _ in pair.align(["unbelievable words", "one▁mark stays out"])]
    assert len(asked) == 1
    again = pair.align(["words unbelievable", None, "unbelievable words"])
    assert len(asked) == 1
    assert [values[cuts[2]:cuts[3]].tolist() for values, cuts in again] == once and all(cuts[1] == cuts[2] for _, cuts in again)


@given(st.lists(st.integers(1, 300), max_size=120), st.lists(st.integers(1, 300), max_size=120), st.sets(st.integers(1, 300)))
def test_inner_tokens_end_alone(a, b, both):
    ends = [sorted({*side, *both, 301}) for side in (a, b)]
    inner = alignment.inner_tokens(*ends)
    assert [[e[i] for i in found] for e, found in zip(ends, inner, strict=True)] == [sorted(set(x) - set(y)) for x, y in (ends, ends[::-1])]


def test_link_counts_cover_all_documents(docs):
    pair = alignment.default_pair()
    linked = alignment.align_documents(docs, pair).select("doc_id", "groups", alignment.links(F.col("groups"), pair).alias("links")).checkpoint()
    rows = alignment.with_link_counts(linked, pair).collect()
    each = [[(g.a_ids[i - 1], g.b_ids[j - 1]) for i, j in zip(np.cumsum(g.a_sizes), np.cumsum(g.b_sizes), strict=True)] for g in (r.groups for r in rows)]
    counts = Counter(link for links in each for link in links)
    highest = {}
    for (_, b_id), n in counts.items():
        highest[b_id] = max(n, highest.get(b_id, 0))
    for row, links in zip(rows, each, strict=True):
        assert row.count_sum == sum(counts[x] for x in links) and row.n_best == sum(counts[x] == highest[x[1]] for x in links)


def test_packed_pieces_hold_every_token_once(docs):
    model = Tokenizer.from_file(packing.default_tokenizer())
    pieces = sorted(packing.pack_documents(docs, packing.default_tokenizer(), 64).collect(), key=lambda p: (p.sequence_id, p.offset))
    ends = [p.sequence_id * 64 + p.offset + p.length for p in pieces]
    assert [p.sequence_id * 64 + p.offset for p in pieces] == [0, *ends[:-1]] and all(p.length == len(p.ids) // 4 for p in pieces)
    texts = Counter([*enumerate(TEXTS), (None, "no id here"), (4, "word")])
    for (doc_id, text), copies in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        expected = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist() == expected * copies, (doc_id, text)
        assert {p.doc_tokens for p in own} == {len(expected)}


def test_token_ids_equal_the_library(data_root):
    stored = pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet"), columns=["text"]).column(0).to_pylist()
    signs = ["".join(map(chr, range(start, start + 40))) for start in range(0, 0x260, 7)]
    texts = [t or "" for t in [*TEXTS, *signs, *(f"a{s}b {s.upper()}'S" for s in signs), *stored]]
    model = Tokenizer.from_file(packing.default_tokenizer())
    expected = [[*e.ids, 1] for e in model.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in packing.document_ids(texts, packing.default_tokenizer())] == expected


def test_spellings_and_signs_share_their_words():
    # Made-up texts; capitals before a mark and names of special tokens must stay as they are.
    apart = packing.separate(pa.array(["The cat.", "the CAT,\nÉté!"])).to_pylist()
    assert {w for t in apart for w in t.split(" ")} == {"the", "cat", ".", ",", "Été", "!"}
    odd = ["T\u0308 xT\u0308 t\u0308", "A<|EndOfText|> a<|endoftext|>X, x", "x\u0301y, a=\u0338b", "İs, aİ. DON'T don't", "\r\n", " "]
    model = Tokenizer.from_file(packing.default_tokenizer())
    for texts in (odd, *([t] for t in odd)):
        assert [i.tolist() for i in packing.document_ids(texts, packing.default_tokenizer())] == [[*model.encode(t).ids, 1] for t in texts]


def test_looking_words_up_does_not_go_through_all_known_ones():
    asked = []

    class Watched(Memory):
        def __iter__(self):
            raise AssertionError("all known words were visited")

    memory = Watched(lambda words: asked.append(words) or map(len, words))
    assert memory.recall(["one", "three", "one"]) == [3, 5, 3] and memory.recall(["three", "four"]) == [5, 4]
    assert asked == [["one", "three"], ["four"]]


def test_the_curve_passes_from_neighbour_to_neighbour():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        grid = np.stack(np.meshgrid(*[range(1 << bits)] * axes), axis=-1).reshape(-1, axes)
        keys = packing.hilbert_keys(grid, bits)
        assert sorted(keys) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_related_documents_are_packed_together(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    place = packing.pack_documents(docs, packing.default_tokenizer()).where("start = 0").join(docs.select("doc_id", "lang"), "doc_id")
    langs = [r.lang for r in place.orderBy("sequence_id", "offset").collect()]
    chance = sum((n / len(langs)) ** 2 for n in Counter(langs).values())
    assert sum(x == y for x, y in pairwise(langs)) / len(langs) > 1.2 * chance


def plain_resample(docs, target, percent, least):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in pairwise(words)]]

    each = {i: features(t) for i, t in docs}
    here, there = Counter(b for _, f in each.values() for b in f), Counter(b for t in target for b in features(t)[1])
    size, other = here.total() + 10_000, there.total() + 10_000
    scored = {}
    for i, (_, f) in each.items():
        gains = [math.floor(1000 * math.log((there[b] + 1) * size / ((here[b] + 1) * other))) for b in f]
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        scored[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((-scored[i][2], i) for i, (n, _) in each.items() if n >= least)
    ranks = {i: n for n, (_, i) in enumerate(able[:percent * len(able) // 100], 1)}
    return {i: (*s, ranks.get(i)) for i, s in scored.items()}


def test_resampling_equals_sorting_all_scores(spark, docs):
    texts = list(enumerate([*TEXTS, *(f"{w} of the mat and {n} cats" for n in range(60) for w in ("colour", "shape"))]))
    target = ["The cat sat on the mat.", None, ""]
    stored = spark.createDataFrame([(*t, 0) for t in texts], "doc_id bigint, text string, rank int").repartition(4)
    for percent, least in ((25, 5), (100, 0), (1, 0), (0, 0)):
        found = resampling.resample(stored, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent, min_words=least)
        assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_resample(texts, target, percent, least)
    repeated = resampling.resample(docs, docs, percent=50, min_words=0).collect()
    assert sorted(r.rank for r in repeated if r.rank) == list(range(1, len(repeated) // 2 + 1))


def test_the_cut_is_found_whatever_the_sketch_says(spark):
    scores = spark.range(1000).select(F.floor(F.sqrt("id")).alias("score"))
    ordered = sorted((math.isqrt(i) for i in range(1000)), reverse=True)
    assert [resampling.lowest_drawn(scores, n, 1000) for n in (1, 39, 40, 500, 1000)] == [ordered[n - 1] for n in (1, 39, 40, 500, 1000)]


def test_running_sum_follows_the_order(spark):
    rows = spark.range(500).select((F.col("id") * 7919 % 500).alias("key"), (F.col("id") % 5).alias("size"))
    found = running_sum(rows, [F.desc("key")], F.col("size"), "before").orderBy(F.desc("key")).collect()
    assert [r.before for r in found] == [sum(x.size for x in found[:n]) for n in range(500)]


def test_no_documents_give_no_rows(docs):
    none = docs.where("false")
    pair = alignment.default_pair()
    assert alignment.align_documents(none, pair).isEmpty()
    assert packing.pack_documents(none, packing.default_tokenizer()).isEmpty()
    assert resampling.resample(none, none).isEmpty()
