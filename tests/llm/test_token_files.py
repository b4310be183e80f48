from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, data_root):
    """The files give back what encoding each text on its own gives."""
    texts = ["", None, "a.b,c!d?", "It's 3.14; don't,ever 'S... x", "<|endoftext|>, <|ENDOFTEXT|>.", "É́té.  x", "ﬁne… ÇA! 5,000.5", "a" * 5000, "one " * 9000]
    docs = spark.createDataFrame([(i * 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    docs = docs.union(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("doc_id + 100", "text", "1")).repartition(6)
    tokenizer = Tokenizer.from_file(FILE)
    start = 0
    got = {r.doc_id: r for r in token_files.token_report(docs, FILE).collect()}
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    assert len(got) == len(rows)
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        r = got[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_empty_table(spark):
    assert token_files.token_report(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
