"""Operators over documents, each against a plain computation over a few made-up rows."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from rideflow.llm import hosts, licenses, mixing, simhash
from rideflow.llm.license_rules import rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, queue string"
LINE = "one two three four five six seven eight nine ten eleven twelve"
# Made up: nulls, blanks, repeats, near copies, a long text and columns whose names the operators use themselves.
TEXTS = [
    None, "", " \n\t", "one", "One TWO three", LINE, LINE, LINE.upper(), LINE + " thirteen", LINE + "\n" + LINE,
    "x " * 3000, "É é # $ & | \n\n#\n#", " ".join(str(i * i) for i in range(2000)),
    "Licensed under the\nApache License, Version 2.0. Or CC-BY-NC 4.0", "Released under the MIT License. " * 3,
    "SPDX-License-Identifier: GPL-3.0-only", "all is well that ends well " * 4,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, ("a", "b", None)[i % 3], 1, 0.5, 7, "q") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "one", None, None, None, None, None, None)], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_host_rules_count_as_stated(docs):
    found = hosts.judge_by_host(docs).where("doc_id is not null").collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        text, words = TEXTS[r.doc_id] or "", words_of(TEXTS[r.doc_id])
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_a_bad_host_takes_its_documents_along_and_a_small_one_does_not(spark):
    judged = [("bad", True)] * 90 + [("bad", False)] * 10 + [("good", False)] * 500 + [("fair", True)] * 10 + [("fair", False)] * 190
    rates = {r.source: r for r in hosts.host_verdicts(spark.createDataFrame([*judged, ("new", True)], "source string, failed boolean"), 0.5).collect()}
    assert rates["bad"].condemned and not rates["good"].condemned and not rates["fair"].condemned
    assert not rates["new"].condemned


def test_license_positions_and_labels(docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect() if r.doc_id is not None}
    assert len(found) == len(TEXTS)
    phrases = {r.label: r.pattern.split() for r in rules() if r.base}
    for doc_id, r in found.items():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = {(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p}
        assert r.n_words == len(words)
        assert {(d.start, d.label) for d in r.detections if d.base} == places
        assert {label for _, label in places} <= set(r.labels) and r.labels == sorted(set(r.labels))
    assert found[13].labels == ["apache-2", "cc-by-nc"] and found[15].labels == ["gpl-3"] and found[0].labels == []


def test_bare_names_and_grants_are_found_without_other_words(spark):
    texts = {"BSD 3-Clause": "bsd-3", "New BSD": "bsd-3", "FreeBSD": "bsd-2", "MIT No Attribution": "mit-0", "Covered by Apache-2.0": "apache-2"}
    found = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "text string, doc_id string")).collect()
    assert [(r.doc_id, r.labels) for r in found] == [(label, [label]) for label in texts.values()]


def test_usual_notices_are_found_also_in_a_very_long_text(spark):
    texts = {
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License": {"gpl-3"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files": {"mit"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted": {"bsd"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl-2"},
        "MIT licensed": {"mit"}, "GPLv3": {"gpl-3"}, "License: GPL v2": {"gpl-2"},
        "https://creativecommons.org/licenses/by-nc/4.0/": {"cc-by-nc"}, "http://www.apache.org/licenses/LICENSE-2.0": {"apache-2"},
        "Licensed under MIT or Apache-2.0": {"mit", "apache-2"}, "under the MIT license. " * 100_000: {"mit"},
    }
    rows = [(i, text) for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
             .selectExpr("doc_id", "labels", "size(detections) AS places").collect()}
    assert [set(found[i].labels) for i, _ in rows] == list(texts.values())
    assert found[len(rows) - 1].places >= 100_000


def example_of(pattern, rng):
    """A text that the pattern of a signature matches, with its choices made at random."""
    def pick(match):
        return rng.choice([*(match[1].split("|") if "(" in match[0] else match[1]), *[""] * bool(match[2])])

    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(\??)", pick, pattern)
    return re.sub(r"(.)(\?)", pick, re.sub(r"\[(\w+)\](\??)", pick, pattern))


def test_examples_of_every_signature_are_found(spark):
    rng, signatures = random.Random(1), rules()
    assert len(signatures) > 200
    examples = [(i, example_of(rule.pattern, rng)) for i, rule in enumerate(signatures) for _ in range(8)]
    assert all(re.fullmatch(signatures[i].pattern, text) for i, text in examples)
    found = licenses.scan_licenses(spark.createDataFrame(examples, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found] == [i for i, _ in examples]
    missed = [
        text for r, (i, text) in zip(found, examples, strict=True)
        if (0, r.n_words, signatures[i].priority, signatures[i].label) not in {(d.start, d.end, d.priority, d.label) for d in r.detections}
    ]
    assert missed == []


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), source) for i, source in enumerate(["big"] * 3000 + ["mid"] * 600 + ["tiny"] * 20 + [None] * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cuts = mixing.mix_sources(docs)
    placed = mixing.with_copies(docs, cuts).select("doc.*", "copies", "source_size", "target").collect()
    assert len(placed) == len(rows)
    total = sum(len(words_of(r.text)) for r in placed)
    assert abs(sum({r.source: r.target for r in placed}.values()) - 1.5 * total) < 1
    for source in ("big", "mid", "tiny", None):
        own = [r for r in placed if r.source == source]
        assert own[0].source_size == sum(len(words_of(r.text)) for r in own)
        assert own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.copies * len(words_of(r.text)) for r in own) - own[0].target) <= 14
        assert {r.copies for r in own} <= {0, 1, 2}
    again = mixing.mixed_documents(docs)
    assert again.columns == docs.columns
    assert Counter(r.doc_id for r in again.collect()) == Counter({r.doc_id: r.copies for r in placed if r.copies})


def brute_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(spark, docs):
    known = {i: brute_print(t) for i, t in enumerate(TEXTS)}
    root = dict.fromkeys(known)
    root = {i: i for i in known}
    for a, b in combinations(known, 2):
        if (known[a] ^ known[b]).bit_count() <= 4:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.print % 2**64, r.component_id) == (known[r.doc_id], root[r.doc_id])
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(root.values()))


@pytest.mark.parametrize("spare", [0, 3])
def test_anchors_miss_no_near_pair(spare):
    rng = np.random.default_rng(1)
    for _ in range(60):
        one = int(rng.integers(0, 2**63))
        other = one
        for bit in rng.choice(64, 4, replace=False):
            other ^= 1 << int(bit)
        homes, reach = set(), set()
        for rows, anchor, home in simhash._placed(np.array([one, other], dtype=np.uint64), 4, spare):
            homes |= set(anchor[(rows == 0) & home].tolist())
            reach |= set(anchor[rows == 1].tolist())
        assert homes & reach


def lowest_linked(links, ids):
    root = {i: i for i in ids}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_links_join_chains_over_several_anchors():
    for seed in range(200):
        rng = np.random.default_rng(seed)
        prints = [int(p) for p in rng.integers(0, 2**63, 2)]
        for _ in range(38):
            prints.append(prints[-2] ^ sum(1 << int(bit) for bit in rng.choice(63, 4, replace=False)))
        ids, around = rng.permutation(40).tolist(), [rng.choice(40, 20, replace=False).tolist() for _ in range(4)]
        rows = [(ids[i], prints[i], anchor, True) for anchor, members in enumerate(around) for i in members]
        near = [(ids[i], ids[j]) for members in around for i, j in combinations(members, 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
        found = simhash._links(pd.DataFrame(rows, columns=["id", "print", "anchor", "home"]), 4)
        assert lowest_linked(zip(found["a"], found["b"], strict=True), ids) == lowest_linked(near, ids)


def test_links_join_a_chain_over_several_blocks():
    """The chain is 1, 3, 2, 0; its ends are compared with the middle only after 4096 others."""
    others = [(i, int(p), 0, False) for i, p in enumerate(np.random.default_rng(1).integers(2**40, 2**63, 4094), 4)]
    rows = [(3, 0xF, 0, True), (2, 0xFF, 0, True), *others, (1, 0, 0, False), (0, 0xFFF, 0, False)]
    found = simhash._links(pd.DataFrame(rows, columns=["id", "print", "anchor", "home"]), 4)
    assert dict(zip(found["a"], found["b"], strict=True)) == {1: 0, 2: 0, 3: 0}


def test_empty_tables(spark, docs):
    nothing = docs.where("false")
    for found in (hosts.judge_by_host(nothing), licenses.scan_licenses(nothing), mixing.mixed_documents(nothing),
                  simhash.near_duplicates(nothing), simhash.one_of_each(nothing)):
        assert found.select(F.count("*")).first()[0] == 0
