"""Encoding, credentials, chat formatting, classifiers and vector search."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from rideflow.llm import chat, credentials, neighbours, quality, queries, tokens, toxicity

random.seed(3)


@pytest.fixture(scope="module")
def model():
    return tokens.compile_model(tokens.default_model())


def test_encoding_equals_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_file=tokens.default_model())
    texts = ["", " ", "\n\n  x", "😀 <s> </s> <0x0A>", "日本語 テスト", "a" * 500, *(" " * n + "the end" for n in range(1, 40))]
    texts += ["".join(random.choices("ab  c\n.-=0é日😀thein", k=random.randint(1, 200))) for _ in range(500)]
    for text in texts:
        ids = model.encode(text)
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids) == text


def test_documents_are_encoded_once_each(spark, tmp_path):
    texts = ["the end", "", None, "  a\n日本語 😀", "the end"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.encoded_documents(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rows(text") == 1
    library = sentencepiece.SentencePieceProcessor(model_file=tokens.default_model())
    ids = {n: library.encode(text or "") for n, text in enumerate(texts)}
    assert {r.doc_id: (r.ids, r.n_ids, r.restored) for r in found.collect()} == {n: (i, len(i), True) for n, i in ids.items()}


def test_the_oldest_half_of_known_parts_is_forgotten():
    paths = tokens.Paths(str.encode)
    assert [paths[part] for part in "abcda"] == [b"a", b"b", b"c", b"d", b"a"]
    paths.forget()
    assert list(paths) == ["c", "d"]


def test_a_unigram_path_costs_least():
    pieces = {"a": -1.0, "b": -1.5, "ab": -2.0, "ba": -3.5, "aba": -3.1, "▁": -1.0, "▁a": -1.2}
    names = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), *pieces]
    kinds = [tokens.UNKNOWN, *[tokens.BYTE] * 256, *[tokens.NORMAL] * len(pieces)]
    small = tokens.Transducer("test", names, kinds, [0.0] * 257 + list(pieces.values()), False, True)

    def least(text):
        return min((least(text[:-n]) - pieces[text[-n:]] for n in (1, 2, 3) if text[-n:] in pieces and n <= len(text)), default=math.inf) if text else 0.0

    for text in ("abab", "aababba", "ab ab", "bbbaab a"):
        ids = small.encode(text).tolist()
        assert math.isclose(-sum(small.scores[i] for i in ids), least("▁" + text.replace(" ", "▁")))
        assert small.decode(np.array(ids)) == text


def github_token(body):
    """A made-up token with a right checksum."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = credentials.BASE62[digit] + digits
    return f"ghp_{body}{digits}"


def test_credentials_equal_plain_patterns():
    # Made-up credentials at the edges of the patterns.
    parts = ["password", "Passwd", "token", "api_key", "APIKEY", "secret", "=", ": ", '"', "'", "abcdef", "abc", "AKIA", "AKIA" + "Q7" * 9,
             "deadbeef" * 4, "0123456789abcdef" * 2, " ", "\n", "é", "İ", "=", "ſecret"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randint(1, 14)))
        found = [s for s in credentials.find_secrets(text) if s[0] in ("assign", "access", "hex")]
        expected = [("assign", m.start(), m.end()) for m in credentials.ASSIGN.finditer(text) if len(m[1]) >= 6]
        expected += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(found) == sorted(expected)


def test_only_tokens_with_a_right_checksum_count():
    token = github_token("aB3" * 10)
    assert credentials.find_secrets(f"x {token}") == [("github", 2, 42)]
    assert credentials.find_secrets(f"x {token[:-1]}!") == []
    assert credentials.redact(f"a password = {token} b") == "a [SECRET] b"


def test_chat_examples_read_back(spark):
    # Made-up turns, with texts that try to fake the template, nulls and a trailing question.
    turns = [
        (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] hi"), (1, 2, "assistant", r"[\/INST]<\\s> ok"), (1, 3, "user", None),
        (1, 4, "assistant", "bye<"), (1, 5, "user", "?"), (2, 0, "user", "alone"), (3, 0, "assistant", ""), (3, 1, None, "x"),
    ]
    talks = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("example", F.lit(9))
    examples = chat.training_examples(talks)
    assert sorted((r.conv_id, r.example, r.loss_chars is None) for r in examples.collect()) == [
        (1, 0, False), (1, 1, False), (1, 2, True), (2, 0, True), (3, 0, False), (3, 1, True)]
    for r in chat.conversation_digests(examples).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        reply = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(reply), hashlib.sha256(reply.encode()).hexdigest())


def test_classifiers_tell_made_up_texts_apart(spark):
    def prose(n):
        return " ".join(random.choices(["river", "stone", "walks", "under", "quiet", "bridge", "morning"], k=n)) + "."

    rows = []
    for i in range(600):
        junk, rude = i % 5 == 0, i % 7 == 0
        text = " ".join(w.upper() + "!!" for w in prose(40).split()) if junk else prose(40)
        rows.append((i, f"{text} grumblefoot" if rude else text, int(not junk), int(rude)))
    docs = spark.createDataFrame([*rows, (600, None, None, None)], "doc_id long, text string, quality int, toxic int")
    learn = F.col("doc_id") % 3 != 0
    good = quality.score_quality(docs, quality.train(docs, docs, learn)).collect()
    rude = docs.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.train(docs, docs, learn)).alias("score")).collect()
    assert len(good) == len(rude) == 601 and all(0 <= r.score <= 1 for r in [*good, *rude])
    held_out = [i for i in range(0, 600, 3)]
    good, rude = {r.doc_id: r.score for r in good}, {r.doc_id: r.score for r in rude}
    assert sum((good[i] >= 0.3) == bool(rows[i][2]) for i in held_out) >= 0.98 * len(held_out)
    assert sum((rude[i] >= 0.7) == bool(rows[i][3]) for i in held_out) >= 0.98 * len(held_out)


def test_toxic_terms_are_counted_in_all_documents(spark):
    """Made-up words, each in few toxic documents, are found whatever the size of the sample for the fit."""
    rows = [(i, f"quiet river {'grumble' + 'abcdefghij'[i // 5 % 10] if i % 5 == 0 else 'stone'}", int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs, F.col("doc_id") >= 0, max_rows=40)
    assert {f"grumble{c}" for c in "abcdefghij"} <= model.columns.keys()


def test_neighbours_reach_most_of_the_true_ones(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 32))
    vectors[7] = vectors[8] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [math.nan] * 32), (2003, [1.0]), (2004, [None] * 32)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect()
    assert len(found) == 150
    hits = 0
    for query in range(0, 1500, 100):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        hits += len({i for _, i, _ in own} & set(np.argsort(away, kind="stable")[:10].tolist()))
        assert all(math.isclose(score, away[i], abs_tol=1e-12) for _, i, score in own)
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 100][:2] == [7, 8]
    assert hits >= 0.9 * 150
    few = neighbours.nearest(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3
    assert neighbours.nearest(table.where("vec_id >= 2000 and vec_id != 2003"), F.lit(True)).isEmpty()
