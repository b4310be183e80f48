"""Quality rules, source mixing, packing, secrets and the whole pipeline on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidemark.llm import mixing, packing, quality

ODD = ["", None, " \n\t", "one", "a b c a b c", "a\na\n \n\na", "é| ü# é| ü# é|", "x" * 5000, "long " * 30000]


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), len(re.findall("[A-Z]", text))]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    """The smallest table with odd rows: empty, null and long texts, null sources, a clashing column."""
    odd = spark.createDataFrame([(10_000 + i, t, None, None if i % 2 else "odd", 0) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, source string, n_chars long")
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(odd.columns).union(odd).selectExpr("*", "1 as size").repartition(4).cache()


def test_statistics_match_direct_count(data_root, documents):
    texts = [r.text for r in documents.select("text").collect()]
    assert (quality.text_statistics(pa.array(texts)) == np.array([statistics(t) for t in texts])).all()


def test_rules_keep_good_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.quality_report(docs, labels).join(labels, "doc_id").filter("not base_failed").groupBy("quality").agg({"*": "count", "kept": "count"}).collect()
    assert len(rows) == 2
    kept = {r.quality: r["count"] for r in quality.quality_report(docs, labels).join(labels, "doc_id").filter("not base_failed and kept").groupBy("quality").count().collect()}
    total = {r.quality: r["count(1)"] for r in rows}
    assert kept[1] >= 0.99 * total[1] and kept.get(0, 0) <= 0.2 * total[0]


def test_mix_meets_targets(documents):
    rows = mixing.mix_sources(documents).collect()
    assert len(rows) == documents.count()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    # the same sharing, step by step
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    want, left, open_sources = {}, 1.5 * sum(sizes.values()), set(sizes)
    while over := {s for s in open_sources if 2 * sizes[s] < left * weight[s] / sum(weight[o] for o in open_sources)}:
        want |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_sources -= over
    want |= {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.1 * want[s] + 50 for s in set(sizes) - {None, "odd"})


def test_packing_places_every_word_once(documents):
    rows = packing.pack(documents, capacity=300).toPandas()
    sizes = {r.doc_id: statistics(r.text)[0] for r in documents.collect()}
    source = {r.doc_id: r.source for r in documents.collect()}
    for doc_id, parts in rows.sort_values("start").groupby("doc_id"):
        assert parts["start"].tolist() == [0, *parts["length"].cumsum().tolist()[:-1]] and parts["length"].sum() == sizes[doc_id]
    assert set(rows["doc_id"]) == {i for i, n in sizes.items() if n}
    for _, sequence in rows.groupby(["shard", "bin"]):
        assert sequence["length"].sum() + sequence["room"].iloc[0] == 300
        assert max(Counter(source[i] for i in sequence["doc_id"]).values()) <= packing.PER_SOURCE


def test_pipeline_runs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert corpus_pipeline.run(spark, folder).count() > 0
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_near_copies_stage_drops_longer_copies(spark):
    """Made-up words: the second text is the first with 15 % more words at its end."""
    words = [f"w{i * 7919 % 10007}" for i in range(345)]
    docs = spark.createDataFrame([(1, " ".join(words[:300])), (2, " ".join(words)), (3, " ".join(words[::-1]))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()} == {1, 3}


def test_rows_without_doc_id_stay(spark):
    """Made-up words; the ids are too large for floats."""
    big = 1 << 60
    rows = [(i, " ".join(f"w{(j + 1) * (n + 7) * 7919 % 100_003}" for j in range(30 + n)), "s") for n, i in enumerate([None, big + 1, None, big + 3, big + 5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.text for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()) == sorted(t for _, t, _ in rows)
    copies = {(r.doc_id, r.size): r.copies for r in mixing.mix_sources(docs).collect()}
    mixed = Counter((r.doc_id, len(r.text.split())) for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert mixed == Counter(copies) and sum(n for (i, _), n in mixed.items() if i is None) > 0
    assert Counter(r.doc_id for r in packing.pack(docs).collect()) == Counter(i for i, *_ in rows)
