from __future__ import annotations

import random
import re

import pytest

from tidemark.llm.similarity_join import _signatures, first_of_each_group, near_copies, shared_regions


def runs(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, min(len(words), 1)))}


def brute_force(rows, k=3, threshold=90):
    sets, low = {i: runs(t, k) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return {i: (len(sets[i]), low[i]) for i in sets}


@pytest.fixture
def texts():
    """Made-up words: groups of copies with more and more edits, and odd rows."""
    rng = random.Random(5)
    out = ["", None, " \n", "one", "One", "two words", "two  Words", "a b c", "Été a b", "été a b"]
    for n in (4, 12, 13, 25, 40, 60, 150, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(n)]
        for edits in [0, 0, 1, 1, 1, 2, 3, 5, 8, 12, 16]:
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = f"x{rng.randrange(5000)}"
            out.append(" ".join(copy))
        step = list(base)
        for _ in range(6):  # a chain whose ends are further apart than its links
            step[rng.randrange(n)] = f"y{rng.randrange(5000)}"
            out.append(" ".join(step))
    return [(i * 3, t) for i, t in enumerate(rng.sample(out, len(out)))]


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == brute_force(texts)
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, low) in got.items() if i == low}


def test_other_run_length_and_threshold(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, run_words=5, threshold=80).collect()}
    assert got == brute_force(texts, 5, 80)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_passages_do_not_bring_texts_together(spark):
    """Made-up words: all texts share a passage of a tenth of their length; some have a copy that just passes or fails."""
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(20)]
    own = [[f"w{rng.randrange(10**6)}" for _ in range(180)] for _ in range(150)]
    rows = [passage + words for words in own]
    for words, extra in zip(own, range(6, 60)):
        rows.append(passage + words + [f"e{rng.randrange(10**6)}" for _ in range(extra)])
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, run_words=5, threshold=80).collect()}
    assert got == brute_force([(r.doc_id, r.text) for r in docs.collect()], 5, 80)
    levels = "digest long, levels array<struct<spare: int, regions: array<long>>>"
    signed = docs.filter("doc_id < 150").select("doc_id", "text").mapInArrow(lambda b: _signatures(b, 5, 80), f"doc_id long, size long, {levels}")
    assert shared_regions(signed).count() == 0
