from __future__ import annotations

import random

from tidemark.llm.line_dedup import MIN_WORDS, drop_repeated_lines


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < MIN_WORDS:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted([a, b], key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(rows):
    seen, out = [], {}
    for i, text in sorted(rows):
        if text is None:
            out[i] = None
            continue
        kept, lost = [], False
        for line in text.split("\n"):
            words = line.split()
            again = bool(words) and any(words == w or one_edit(words, w) for w in seen)
            lost |= again
            if not again:
                kept.append(line)
            if words:
                seen.append(words)
        if not lost or any(k.split() for k in kept):
            out[i] = "\n".join(kept)
    return out


def test_matches_direct_search(spark):
    """Made-up lines of few different words, so that many are one or two edits apart."""
    rng = random.Random(4)
    base = [[f"w{rng.randrange(40)}" for _ in range(rng.choice([1, 2, 4, 5, 6, 7, 12, 31]))] for _ in range(25)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(words))
            words[at : at + rng.choice([0, 1])] = rng.choice([[], ["new"], [f"w{rng.randrange(40)}"]])
            words = words or ["x"]
        return rng.choice([" ", "  "]).join(words)

    texts = ["", None, " ", "\n\n", "w1", "w1"] + ["\n".join(line() for _ in range(rng.randrange(1, 7))) for _ in range(70)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(t, i, "kept", i) for i, t in rows], "text string, doc_id long, lines string, line long").repartition(3)
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    got = out.collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows)
    assert all(r.lines == "kept" and r.line == r.doc_id for r in got)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_doc_ids_and_maps(spark):
    a, b = "one line of six words here", "another line that nobody else has"
    rows = [(1, a, {"k": 1}), (1, a, {"k": 1}), (1, b, {"k": 2}), (None, b, None), (None, a + "\n" + "x y", None), (None, None, None)]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, `row` map<string,int>"))
    assert sorted(map(str, (r.text for r in out.collect()))) == sorted(["None", b, a + "\nx y"]), "null ids come first"
