"""Token ids in compact binary files.

Documents are encoded in order and their ids cut into blocks of fixed size.  A block
is turned on its side, into one plane for each byte (or bit) of the ids, because
neighbouring high bytes are nearly equal and compress well.  Each plane is packed
with zstandard.  The end of the file holds the index: where each chunk's planes
are, and the id and length of every document, so any range of ids can be read
without the rest.

Layout: magic, planes of all chunks, document ids and lengths (packed), index as
JSON, length of that JSON (8 bytes), magic.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabweather.llm.tables import corpus_table, shared_files, stored
from cabweather.sources.storage import run_folder

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 16
END_ID = 2
BATCH_TEXTS = 8000         # texts whose words are encoded together
CACHED_WORDS = 300_000     # words whose ids a worker remembers


@cache
def _tokenizer(path: str) -> tuple[Tokenizer, dict[str, bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path), {}


def ids_in_place(parts: list[bytes], kind: np.dtype, places: np.ndarray, offsets: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the offset of each text.

    ``parts`` are the ids of the distinct words, ``places`` the word at each position, and
    ``offsets`` each text's first position.
    """
    size = np.array([len(x) // kind.itemsize for x in parts], np.int64)
    begin = np.cumsum(size) - size
    sizes = size[places]
    ends = np.append(0, np.cumsum(sizes))
    at = np.repeat(begin[places] - ends[:-1], sizes) + np.arange(ends[-1])
    return np.frombuffer(b"".join(parts), kind)[at], ends[offsets - offsets[0]]


def encoded(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and the offset of each text, for tokenizers that drop
    white space.

    White space always ends a token there, so a text's ids are those of its words in
    a row, and each word of a batch needs encoding only once.  Null texts are empty.
    """
    tokenizer, known = _tokenizer(tokenizer_file)
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    new = [w for w in words if w not in known]
    ids = [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
    here = dict(zip(new, ids, strict=True))
    for word in new[:max(0, CACHED_WORDS - len(known))]:
        known[word] = here[word]
    parts = [here[w] if w in here else known[w] for w in words]
    return ids_in_place(parts, np.dtype("<u4"), coded.indices.to_numpy(), split.offsets.to_numpy())


def _planes(block: np.ndarray, bits: bool) -> np.ndarray:
    planes = np.ascontiguousarray(block.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if not bits:
        return planes
    return np.packbits(np.unpackbits(planes[:, :, None], axis=2).transpose(0, 2, 1).reshape(32, -1), axis=1)


def _block(planes: list[bytes], n: int, bits: bool) -> np.ndarray:
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :n].reshape(4, 8, n).transpose(0, 2, 1), axis=2)[:, :, 0]
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class IdWriter:
    """Writes documents' ids to one file; it appears under its name once complete."""

    def __init__(self, path: str, bit_planes: bool = False):
        self.files, self.path = shared_files(path)
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"
        self.out = self.files.open_output_stream(self.part)
        self.out.write(MAGIC)
        self.bits, self.at = bit_planes, len(MAGIC)
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.waiting, self.n_waiting = [], 0
        self.chunks, self.doc_ids, self.lengths = [], [], []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._write(ids[at:at + BLOCK_IDS])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = [self.pack(p.tobytes()) for p in _planes(ids, self.bits)]
        self.chunks.append({"at": self.at, "n": len(ids), "planes": [len(p) for p in planes]})
        self.out.write(b"".join(planes))
        self.at += sum(map(len, planes))

    def close(self) -> int:
        """Finishes the file and returns the number of ids in it."""
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        lists = [self.pack(np.array(x, "<i8").tobytes()) for x in (self.doc_ids, self.lengths)]
        index = json.dumps({"bits": self.bits, "chunks": self.chunks, "lists_at": self.at,
                            "lists": [len(x) for x in lists]}).encode()
        self.out.write(b"".join([*lists, index, len(index).to_bytes(8, "little"), MAGIC]))
        self.out.close()
        self.files.move(self.part, self.path)
        return sum(self.lengths)


class IdReader:
    """Reads ranges of ids, or all documents in order, from one file."""

    def __init__(self, path: str):
        files, path = shared_files(path)
        self.file = files.open_input_file(path)
        size = self.file.size()
        tail = self.file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        length = int.from_bytes(tail[:8], "little")
        self.index = json.loads(self.file.read_at(length, size - 16 - length))
        self.unpack = zstandard.ZstdDecompressor().decompress
        a, b = self.index["lists"]
        at = self.index["lists_at"]
        self.doc_ids = np.frombuffer(self.unpack(self.file.read_at(a, at)), "<i8")
        self.lengths = np.frombuffer(self.unpack(self.file.read_at(b, at + a)), "<i8")

    def chunk(self, k: int) -> np.ndarray:
        chunk, planes = self.index["chunks"][k], []
        data, at = self.file.read_at(sum(chunk["planes"]), chunk["at"]), 0
        for size in chunk["planes"]:
            planes.append(self.unpack(data[at:at + size]))
            at += size
        return _block(planes, chunk["n"], self.index["bits"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; only the chunks that hold them are read."""
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        parts = [self.chunk(k) for k in range(first, last)] if stop > start else [np.zeros(0, "<u4")]
        return np.concatenate(parts)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        held, k = np.zeros(0, "<u4"), 0
        for doc_id, n in zip(self.doc_ids.tolist(), self.lengths.tolist(), strict=True):
            parts, have = [held], len(held)
            while have < n:
                parts.append(self.chunk(k))
                have, k = have + len(parts[-1]), k + 1
            held = np.concatenate(parts)
            yield doc_id, held[:n]
            held = held[n:]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                      bit_planes: bool = False) -> DataFrame:
    """Encodes (doc_id, text) into files under ``folder``, in ascending ``doc_id`` order.

    Returns ``path``, ``first_doc`` and ``n_ids`` of each file.  ``end_id`` follows every
    document; a null text has only that.  A file is named after its first document,
    so a task that runs again replaces its own file with the same content.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                ids, ends = encoded(part.column(1), tokenizer_file)
                for k, doc_id in enumerate(part.column(0).to_pylist()):
                    if writer is None:
                        first = doc_id
                        path = f"{folder}/ids-{first + 2**63:020d}.bin"
                        writer = IdWriter(path, bit_planes)
                    writer.add(doc_id, np.append(ids[ends[k]:ends[k + 1]], np.uint32(end_id)))
        if writer is not None:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_doc": [first], "n_ids": [writer.close()]})

    files, path = shared_files(folder)
    files.create_dir(path)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "path string, first_doc long, n_ids long"), "token-files")


def read_token_files(written: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and the digest of its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                reader = IdReader(path)
                sums = [zlib.crc32(ids.tobytes()) for _, ids in reader.documents()]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": reader.doc_ids, "start": start + np.cumsum(reader.lengths) - reader.lengths,
                    "n_tokens": reader.lengths, "ids_crc32": pa.array(sums, pa.int64())})

    # One row per file, so the running total is small whatever the corpus.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    n_tasks = int(written.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(n_tasks, "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and reads them back."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    written = write_token_files(corpus_table(spark, tables_dir, "documents"),
                                run_folder(spark, "token-ids"), tokenizer_file)
    return read_token_files(written)
