from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tidemark.llm.periodic_runs import collapse_runs, run_report, runs_of


def brute_force(words, copies, shortest):
    """Every stretch tried for every period, smallest first."""
    n, found = len(words), {}
    for period in range(1, n // copies + 1):
        for start in range(n):
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            extended = start and start + period - 1 < n and words[start - 1] == words[start + period - 1]
            if not extended and end - start >= max(copies * period, shortest):
                if not any(s <= start and end <= s + length and q < period for s, length, q in found):
                    found[start, end - start, period] = True
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_a_direct_search(seed):
    rng = random.Random(seed)
    for _ in range(200):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 40))]
        if rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randint(1, 8)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        copies, shortest = rng.choice([2, 3, 4]), rng.choice([2, 6])
        found = [tuple(r) for r in runs_of(np.array(words), copies, shortest).tolist()]
        assert found == brute_force(words, copies, shortest)


def test_documents_equal_a_direct_search(spark):
    """Texts of few words, so that many repeat; some with odd spaces."""
    rng = random.Random(7)
    texts = []
    for _ in range(150):
        words = [rng.choice(["la", "LA", "lé", "x"]) for _ in range(rng.randint(1, 60))]
        phrase = [f"w{i}" for i in range(rng.randint(1, 9))]
        words[rng.randrange(len(words)) :] = phrase * rng.randint(3, 6) + phrase[: rng.randrange(len(phrase))]
        texts.append("".join(w + rng.choice([" ", "\n", "\t\x0b "]) for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in collapse_runs(docs).collect():
        words = texts[row.doc_id].encode().split()
        runs = brute_force(words, 4, 6)
        assert [tuple(r) for r in row.runs] == runs
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in repeats)


def test_report_of_odd_documents(spark):
    """No words, no runs, two runs that repeat equally often, a very long text, and clashing columns."""
    long_text = " ".join(["start", *(f"w{i % 7000}" for i in range(70000)), "end"])
    texts = [None, "", " \n", "one two three four", "a b " * 4 + "c d " * 4, "a b a b a b a b", long_text, "a a a a a"]
    rows = [(i if i != 3 else None, t, 5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int, start string")
    got = {r.doc_id: r for r in run_report(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, text in [(0, ""), (1, ""), (2, ""), (None, "one two three four"), (7, "a a a a a")]:
        assert tuple(got[i]) == (i, 0, None, None, None, None, sha(""), sha(text))
    assert tuple(got[4]) == (4, 2, 0, 8, 2, 4000, sha("0,8,2\n8,8,2\n"), sha("a b c d"))
    assert tuple(got[5])[1:6] == (1, 0, 8, 2, 4000)
    assert tuple(got[6]) == (6, 1, 1, 70000, 7000, 10000, sha("1,70000,7000\n"), sha(" ".join(["start", *(f"w{i}" for i in range(7000)), "end"])))
    assert run_report(docs.limit(0)).count() == 0
