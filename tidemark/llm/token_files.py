"""Token files: documents as token ids in Arrow files of equal-length sequences.

Documents are ordered by doc_id over the files, each with an end id after it, and cut into
sequences of SEQUENCE ids without regard to their bounds. A file holds record batches with
two fixed-size-list columns, ids and mask (false for padding at a file's end), so that any
sequence can be mapped into memory and used without a copy. Beside each is a file that says
where each document starts. Files are written in the session's shared folder; a task that
runs twice writes two files, of which the returned listing names one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.text_arrays import Texts, text_blocks
from tidemark.session import run_dir

END_ID = 1
SEQUENCE = 2048
#: Sequences in a record batch.
BATCH = 256
#: Bytes of text that go to one file, about.
FILE_BYTES = 64 << 20
#: Pieces of words whose ids a worker remembers.
REMEMBERED = 3_000_000

_MARK, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


class Encoder:
    """Ids of whole blocks of texts for a tokenizer whose tokens never cross white space.

    Each different piece of a word is encoded once and remembered by its hash. Words are cut
    where plain letters or digits meet a punctuation mark, which always separates tokens."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        self.known, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, self.type)

    def _learn(self, pieces: list[str], hashes: np.ndarray) -> None:
        if len(self.known) > REMEMBERED:
            self.forget()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        ends = self.bounds[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)
        known, at = np.concatenate([self.known, hashes]), np.concatenate([self.at, np.arange(len(hashes)) + len(self.at)])
        order = np.argsort(known, kind="stable")
        self.known, self.at = known[order], at[order]
        self.bounds = np.concatenate([self.bounds, ends])
        self.ids = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), self.type, int(ends[-1] - self.bounds[-len(ends) - 1]) if len(ends) else 0)])

    def encode(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with END_ID after it, and how many each text has."""
        starts, ends, _ = t.words()
        mark, letter = _MARK[t.data], _LETTER[t.data]
        cut = (mark[1:] & letter[:-1]) | (letter[1:] & mark[:-1])
        cuts = np.flatnonzero(cut) + 1
        cuts = cuts[~np.isin(cuts, t.offsets)]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        hashes, sample, which = np.unique(t.hasher()(starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        there = place < len(self.known)
        new[there] = self.known[place[there]] != hashes[there]
        if new.any():
            if len(self.known) > REMEMBERED:
                self.forget()
                new[:] = True
            data = t.data.tobytes()
            self._learn([data[starts[i] : ends[i]].decode() for i in sample[new]], hashes[new])
            place = np.searchsorted(self.known, hashes)
        entry = self.at[place][which]
        counts = self.bounds[entry + 1] - self.bounds[entry]
        first = np.searchsorted(starts, t.offsets)
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.bounds[entry] - total[:-1], counts) + np.arange(total[-1])]
        return np.insert(ids, total[first[1:]], END_ID), np.diff(total[first]) + 1


def _columns(kind: type) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])


class Writer:
    """Writes ids to one file as they come."""

    def __init__(self, sink, kind: type):
        self.schema, self.rest, self.written = _columns(kind), np.zeros(0, kind), 0
        self.file = pa.ipc.new_file(sink, self.schema)

    def _put(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE) for x in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids])
        self.written += len(ids)
        size = BATCH * SEQUENCE
        while len(self.rest) >= size:
            self._put(self.rest[:size], size)
            self.rest = self.rest[size:]

    def close(self) -> None:
        if real := len(self.rest):
            self._put(np.pad(self.rest, (0, -real % SEQUENCE)), real)
        self.file.close()


class Reader:
    """Ids of one file by place; holds one batch at a time."""

    def __init__(self, source):
        self.file, self.number, self.batch = pa.ipc.open_file(source), -1, None

    def ids(self, start: int, stop: int) -> np.ndarray:
        parts, size = [], BATCH * SEQUENCE
        while start < stop:
            if start // size != self.number:
                self.number = start // size
                self.batch = self.file.get_batch(self.number).column("ids").flatten().to_numpy()
            at = start % size
            parts.append(self.batch[at : min(at + stop - start, size)])
            start += len(parts[-1])
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Write the texts' ids under `folder`, which every executor must reach; returns the listing.

    docs: doc_id, text; other columns are ignored, null counts as empty. The listing has one
    row for each file that is not empty: its number in the order of doc_id, path, documents,
    and start and n_ids, the place of its first id among all and how many it has."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = docs.select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder, writer, ids, lengths = None, None, [], []
        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{task.partitionId():06d}-{task.taskAttemptId()}"
        for batch in batches:
            if writer is None and len(batch):
                encoder = Encoder(tokenizer.value)
                store.create_dir(root)
                sink = store.open_output_stream(f"{path}.arrow")
                writer = Writer(sink, encoder.type)
            for t in text_blocks(batch.column("text"), 4 << 20):
                found, counts = encoder.encode(t)
                writer.add(found)
                lengths.append(counts)
            ids.append(batch.column("doc_id"))
        if writer is not None:
            writer.close()
            sink.close()
            counts = np.concatenate(lengths)
            index = pa.table({"doc_id": pa.chunked_array(ids), "start": np.cumsum(counts) - counts, "length": counts})
            with store.open_output_stream(f"{path}.documents.arrow") as out, pa.ipc.new_file(out, index.schema) as file:
                file.write_table(index)
            yield pa.RecordBatch.from_pydict({"number": [task.partitionId()], "path": [path], "documents": [len(index)], "n_ids": [writer.written]})

    files = max(1, -(-total // FILE_BYTES))
    listing = (
        texts.repartitionByRange(files, F.col("doc_id").asc_nulls_last()).sortWithinPartitions(F.col("doc_id").asc_nulls_last())
        .mapInArrow(write, "number long, path string, documents long, n_ids long").checkpoint()
    )
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return listing.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(listing: DataFrame, folder: str, doc_id_type: str = "bigint") -> DataFrame:
    """For each document in the files doc_id, start (ids before it), n_tokens and the CRC-32 of its ids.

    The checksum is over the ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{row['path']}.documents.arrow") as f:
                    index = pa.ipc.open_file(f).read_all().combine_chunks()
                start, length = index["start"].to_numpy(), index["length"].to_numpy()
                with store.open_input_file(f"{row['path']}.arrow") as f:
                    reader = Reader(f)
                    sums = [zlib.crc32(reader.ids(a, a + n).astype("<u4").tobytes()) for a, n in zip(start.tolist(), length.tolist())]
                yield from pa.table({"doc_id": index["doc_id"], "start": start + row["start"], "n_tokens": length, "ids_crc32": pa.array(sums, pa.int64())}).to_batches()

    files = max(1, listing.count())
    return listing.select("path", "start", "number").repartition(files, "number").mapInArrow(read, f"doc_id {doc_id_type}, start long, n_tokens long, ids_crc32 long")


def token_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents as token files in a new shared folder and describe each from them."""
    folder = run_dir(docs.sparkSession, "tokens")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_documents(write_token_files(docs, tokenizer_file, folder), folder, docs.schema["doc_id"].dataType.simpleString())
