from __future__ import annotations

import random

from tidemark.llm.paragraph_dedup import repeated_passages, tune_bands
from tidemark.llm.quotes import quotes


def test_bands_reach_recall():
    bands, rows = tune_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and bands * rows <= 32


def test_finds_copies_edits_and_quotes(spark):
    """Made-up words: unique documents, and some that share a paragraph, an edited one or a quote."""
    rng = random.Random(2)

    def words(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    shared, edited, quote, short = words(60), words(80).split(), words(60), words(8)
    near = list(edited)
    near[40] = "changed"
    texts = {
        1: f"{words(50)}\n{shared}", 2: f"{shared}\n{words(70)}", 3: f"{words(30)}\n{shared}\n{words(30)}\n{shared}",
        4: f"{words(40)}\n{' '.join(edited)}", 5: " ".join(near), 6: f"{words(90)} {quote} {words(80)}",
        7: f"é {words(77)} {quote} {words(66)}", 8: None, 9: "", 10: f"{short}\n{words(40)}", 11: f"{short}\n{words(40)}",
    } | {i: f"{words(200)}\n{words(30)}" for i in range(12, 40)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int").repartition(4)
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(2, 1), (3, 1), (5, 4), (7, 6)}
    for r in found:
        passage = texts[r.doc_id].encode()[r.start : r.end].decode()
        assert passage.strip() in {2: shared, 3: shared, 5: " ".join(near), 7: quote}[r.doc_id]
        assert len(passage.split()) >= 20
    lines = [r for r in found if r.doc_id == 3 and r.end - r.start == len(shared)]
    assert len(lines) == 2


def test_finds_near_copies_among_many_alike(spark):
    """Made-up paragraphs from one template: each is like its own copy only, but all share much."""
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    template, texts = words(80), []
    for _ in range(400):
        first = template + words(20)
        second = list(first)
        second[-4] = second[-12] = "changed"
        texts += [" ".join(first), " ".join(second)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    copies = {(r.doc_id, r.kept_doc_id) for r in repeated_passages(docs).collect() if r.end - r.start == len(texts[r.doc_id])}
    assert len(copies & {(i + 1, i) for i in range(0, 800, 2)}) >= 390


def test_finds_whole_quotes_of_any_length(spark):
    """Made-up words: each second text quotes 20 to 60 words of the one before, inside a longer line."""
    rng = random.Random(4)

    def words(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    texts, expected = [], set()
    for n in [*range(17, 61)] * 3:
        quote, before = words(n), words(rng.randrange(5, 60))
        texts += [f"{words(40)} {quote} {words(30)}", f"{before} {quote} {words(25)}"]
        if n >= 20:
            expected.add((len(texts) - 1, len(before) + 1, len(before) + 1 + len(quote), len(texts) - 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {(r.doc_id, r.start, r.end, r.kept_doc_id) for r in repeated_passages(docs).collect()} == expected


def test_quotes_match_direct_search(spark):
    """Made-up texts of few passages, whole and in parts, so that many share parts of each other's quotes."""
    rng = random.Random(6)
    passages = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (8, 12, 19, 25, 40, 90)]
    texts = []
    for _ in range(150):
        text = []
        for p in rng.choices(passages, k=rng.randrange(1, 6)):
            text += p[rng.randrange(len(p)) :] if rng.random() < 0.4 else p
            text += [f"w{rng.randrange(300)}" for _ in range(rng.choice([0, 1, 15]))]
        texts.append(text)
    seen, expected = set(), set()
    for i, text in enumerate(texts):
        for s in range(len(text) - 19):
            if (run := tuple(text[s : s + 20])) in seen:
                expected |= {(i, s + j) for j in range(20)}
            seen.add(run)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = set()
    for r in quotes(docs, 20).collect():
        text = " ".join(texts[r.doc_id])
        first = len(text[: r.start].split())
        found |= {(r.doc_id, first + j) for j in range(len(text[r.start : r.end].split()))}
    assert found == expected


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
