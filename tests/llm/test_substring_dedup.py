from __future__ import annotations

import hashlib
import random
import re

from tidemark.llm import substring_dedup
from tidemark.llm.substring_dedup import LENGTH, removal_report


def brute_force(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - LENGTH + 1):
            piece = data[s : s + LENGTH]
            if piece in seen:
                gone[s : s + LENGTH] = b"\1" * LENGTH
            seen.add(piece)
        spans = sum(1 for j, g in enumerate(gone) if g and (j == 0 or not gone[j - 1]))
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


def made_up_texts():
    """Random letters with passages around the length limit copied between and within texts."""
    rng = random.Random(11)
    letters = "abcdefghij éü\n"

    def some(n):
        return "".join(rng.choice(letters) for _ in range(n))

    passages = [some(n) for n in (60, 85, 90, 95, 100, 130, 400, 1500)]
    out = ["", None, "short", some(99), "a" * 99, "a" * 100, "a" * 101, "a" * 400, "ab" * 300, "xyz" * 70 + some(200) + "xyz" * 70]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += [some(rng.choice([0, 1, 2, 30, 200])), p[a:] if rng.random() < 0.3 else p]
        out.append("".join(parts))
    out += [out[20], out[21], out[20]]
    return list(enumerate(rng.sample(out, len(out))))


def test_matches_direct_search(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in removal_report(docs).collect()}
    assert got == brute_force(rows)


def test_common_phrases_do_not_meet_in_one_task(spark, monkeypatch):
    """Made-up texts: a phrase stands in all of them, each time in other surroundings or one of a few."""
    rng = random.Random(12)

    def some(n):
        return "".join(rng.choice("abcdefghij ") for _ in range(n))

    phrase, ends = some(60), [some(50) for _ in range(20)]
    rows = [(i, some(150) + phrase + (rng.choice(ends) if i % 3 else "") + some(150)) for i in range(600)]
    compare = substring_dedup._repeated_strings

    def bounded(group):
        assert group["seed"].value_counts().max() <= 50
        return compare(group)

    monkeypatch.setattr(substring_dedup, "COMMON", 50)
    monkeypatch.setattr(substring_dedup, "_repeated_strings", bounded)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in removal_report(docs).collect()}
    assert got == brute_force(rows)


def test_common_seeds_do_not_hide_rare_repeats(spark, monkeypatch):
    """Made-up texts: a few share one common phrase, all others repeat passages of their own."""
    rng = random.Random(13)

    def some(n):
        return "".join(rng.choice("abcdefghij ") for _ in range(n))

    phrase = some(60)
    texts = [some(150) + phrase + some(150) for _ in range(300)]
    for _ in range(600):
        passage = some(140)
        texts += [some(120) + passage + some(120) for _ in range(2)]
    rows = list(enumerate(texts))
    monkeypatch.setattr(substring_dedup, "COMMON", 10)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in removal_report(docs).collect()}
    assert got == brute_force(rows)


def test_texts_are_dealt_out_once(spark):
    """The texts are by far the largest rows; all steps that need them share one shuffle."""
    result = removal_report(spark.createDataFrame(made_up_texts(), "doc_id long, text string"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[doc_id#\d+L?, text#\d+\]", plan)


def test_empty_table(spark):
    assert removal_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
