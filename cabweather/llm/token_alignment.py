"""Which tokens of two tokenizers cover the same stretch of text.

Both tokenizers cut a text's bytes into tokens.  Wherever a token of each ends at the
same byte, the text is cut into groups, and the two tokens that end there are linked.
Counted over the corpus, links show which ids of one vocabulary stand for which of the
other, as needed to carry a model's knowledge from one tokenizer to another.

The tokenizers agree on most of a text, so the ends of their tokens are compared
along a diagonal: at the current shift between the two, ever longer stretches are
compared at once.  Only where they differ are single tokens looked at, until both end
together again, which gives the next shift.

Neither tokenizer joins characters across a space between two words, so each distinct
word of a block of texts is encoded and aligned once.  Blocks are stored with their
words in place; the counts of all blocks are added up and handed back to each block.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabweather.llm.tables import corpus_table, stored

BLOCK_BYTES = 1 << 23
BATCH_WORDS = 20_000      # encoded at once; their tokens take a hundred times the room of their text
BATCH_CHARS = 1 << 18     # likewise, where a "word" is a whole text
CACHED_WORDS = 100_000
CACHED_CHARS = 48         # longer words hardly come again, and whole texts would fill the memory
BLOCK_GROUP = 4           # blocks that a file writer or reader holds at once
B_IDS = 1 << 16           # a pair of ids is one number: a * B_IDS + b
# A space beside other white space, where a token may reach across it.
JOINED_SPACES = r" [\s\x0B\x{85}\p{Z}]|[\s\x0B\x{85}\p{Z}] |^ | $"
BLOCKS = ("block long, doc_ids array<long>, n_a array<long>, n_b array<long>, digests array<string>, "
          "n_words array<int>, words binary, n_links array<int>, links binary, pairs array<long>, times array<long>")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes: printable ones
    stand for themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, the bytes of all their tokens and a bounded store of aligned words."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_level_file), SentencePieceProcessor(model_file=piece_file)
        self.a.encode_special_tokens = True        # their strings inside texts are plain text
        letters = _byte_letters()
        self.a_bytes = [bytes(letters[c] for c in self.a.id_to_token(i)) if all(
            c in letters for c in self.a.id_to_token(i)) else b"" for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.digits = [f"{i}{end}".encode() for i in range(max(len(self.a_bytes), len(pieces))) for end in ",|;"]
        self.known: dict[str, tuple[bytes, int, int, bytes]] = {}

    def aligned(self, words: list[str]) -> list[tuple[bytes, int, int, bytes]]:
        """For each word with a space before it: its groups as text, the number of
        tokens of either kind, and its linked pairs.  A word whose tokens do not give
        back its bytes has no groups."""
        new = [w for w in words if w not in self.known]
        here = {}
        for part in batches_of(new):
            here.update(zip(part, self._align(part), strict=True))
        found = [here[w] if w in here else self.known[w] for w in words]
        short = [w for w in new if len(w) <= CACHED_CHARS]
        for word in short[:max(0, CACHED_WORDS - len(self.known))]:
            self.known[word] = here[word]
        return found

    def _align(self, words: list[str]) -> list[tuple[bytes, int, int, bytes]]:
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        ids_b = self.b.encode(words, num_threads=1)
        whole = [(" " + w).encode() for w in words]
        good = [k for k, data in enumerate(whole)
                if b"".join([self.a_bytes[i] for i in ids_a[k]]) == data == b"".join([self.b_bytes[i] for i in ids_b[k]])]
        found = [(b"", 0, 0, b"")] * len(words)
        if not good:
            return found
        a, b = (np.concatenate([np.array(ids[k], np.int64) for k in good]) for ids in (ids_a, ids_b))
        sizes_a, sizes_b = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        last_a, last_b = linked(np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]))

        # Groups as text: the tokens of A, then those of B, group by group.
        text = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        before_b = np.append(0, last_b + 1)[group_a]
        text[np.arange(len(a)) + before_b] = 3 * a + np.isin(np.arange(len(a)), last_a, assume_unique=True)
        text[np.arange(len(b)) + last_a[group_b] + 1] = 3 * b + 2 * np.isin(
            np.arange(len(b)), last_b, assume_unique=True)
        parts = [self.digits[k] for k in text.tolist()]
        pairs = (a[last_a] * B_IDS + b[last_b]).tobytes()
        ends_a, ends_b = (np.cumsum([len(ids[k]) for k in good]) for ids in (ids_a, ids_b))
        ends = np.searchsorted(last_a, ends_a - 1) + 1
        at = at_a = at_b = 0
        for k, end_a, end_b, end in zip(good, ends_a.tolist(), ends_b.tolist(), ends.tolist(), strict=True):
            found[k] = (b"".join(parts[at_a + at_b:end_a + end_b]), end_a - at_a, end_b - at_b, pairs[8 * at:8 * end])
            at, at_a, at_b = end, end_a, end_b
        return found


def batches_of(words: list[str]) -> Iterator[list[str]]:
    """The words in order, in parts that are bounded in number and in characters; a
    longer one is a part of its own."""
    first = chars = 0
    for k, word in enumerate(words):
        if k > first and (k - first == BATCH_WORDS or chars + len(word) > BATCH_CHARS):
            yield words[first:k]
            first, chars = k, 0
        chars += len(word)
    if words:
        yield words[first:]


@cache
def _tokenizers(byte_level_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(byte_level_file, piece_file)


def linked(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two rising arrays, with the same last value, at which they are equal."""
    a, b = ends_a.tolist(), ends_b.tolist()
    bytes_a, bytes_b = ends_a.astype(np.int64).tobytes(), ends_b.astype(np.int64).tobytes()
    n, i, j = len(a), 0, 0
    starts, shifts, lengths = [], [], []
    while i < n:
        end_a, end_b = a[i], b[j]
        while end_a != end_b:           # an irregular group: step on where less text is covered
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        first, shift = i, 8 * (j - i)
        at, step = 8 * i + 8, 8
        while at < 8 * n and bytes_a[at:at + step] == bytes_b[at + shift:at + shift + step]:
            at += step
            step *= 2
        while step > 8:                 # the stretch ends inside the last step
            step //= 2
            if at < 8 * n and bytes_a[at:at + step] == bytes_b[at + shift:at + shift + step]:
                at += step
        i = min(at // 8, n)
        starts.append(first)
        shifts.append(shift // 8)
        lengths.append(i - first)
        j = i + shift // 8
    lengths = np.array(lengths, np.int64)
    before = np.cumsum(lengths) - lengths
    in_a = np.arange(lengths.sum()) + np.repeat(np.array(starts, np.int64) - before, lengths)
    return in_a, in_a + np.repeat(np.array(shifts, np.int64), lengths)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive parts with the given sizes."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _block(ids: pa.Array, words: pa.ListArray, tokenizers: Tokenizers) -> pa.RecordBatch:
    coded = words.flatten().dictionary_encode()
    places = coded.indices.to_numpy().astype(np.int32)
    texts, n_a, n_b, pairs = zip(*tokenizers.aligned(coded.dictionary.to_pylist()), strict=True)
    n_words = words.value_lengths().to_numpy().astype(np.int64)
    in_groups = np.array([bool(t) for t in texts])
    whole = _sums(in_groups[places], n_words) == n_words
    digests, ends = [], np.cumsum(n_words).tolist()
    for good, start, end in zip(whole.tolist(), [0, *ends], ends):
        groups = b"".join([texts[k] for k in places[start:end].tolist()])[:-1] if good else b""
        digests.append(hashlib.sha256(groups).hexdigest() if good else "")
    places, n_words = places[np.repeat(whole, n_words)], n_words * whole
    distinct, links = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
    n_links = np.array([len(p) // 8 for p in pairs])
    times = np.bincount(links, np.repeat(np.bincount(places, minlength=len(texts)), n_links), len(distinct))
    row = {"block": uuid.uuid4().int >> 65, "doc_ids": ids,
           "n_a": _sums(np.array(n_a)[places], n_words), "n_b": _sums(np.array(n_b)[places], n_words),
           "digests": digests, "n_words": n_words.astype(np.int32), "words": places.tobytes(),
           "n_links": n_links.astype(np.int32), "links": links.astype(np.int32).tobytes(),
           "pairs": distinct, "times": times.astype(np.int64)}
    return pa.RecordBatch.from_pydict({
        name: pa.array([x]) if isinstance(x, (int, bytes)) else pa.ListArray.from_arrays(
            pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x))
        for name, x in row.items()})


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of each document's links, block by block."""
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch[name][k] for name in batch.schema.names}
            lists = {name: row[name].values for name in ("doc_ids", "n_a", "n_b", "digests")}
            n_words, n_links = (row[name].values.to_numpy().astype(np.int64) for name in ("n_words", "n_links"))
            links, words = (np.frombuffer(row[name].as_py(), np.int32) for name in ("links", "words"))
            known = row["known"].values
            if known is None or not len(known):
                counts = best = np.zeros(len(row["pairs"].values), np.int64)
            else:
                counts, best = (known.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
                                for name in ("n", "best"))
            count, highest, number = (_sums(_sums(values, n_links)[words], n_words) for values in (
                counts[links], best[links], np.ones(len(links), np.int64)))
            yield pa.RecordBatch.from_arrays(
                [lists["doc_ids"], lists["n_a"], lists["n_b"], pa.array(number), pa.array(number),
                 pa.array(highest), pa.array(count), lists["digests"]],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row per (doc_id, text) row with its groups and links between two tokenizers.

    ``n_a`` and ``n_b`` count its tokens, ``count_sum`` adds up how often the corpus links
    each of its linked pairs, and ``n_best`` counts the links to the most frequent partner
    of their B token.  ``groups_sha256`` digests the groups' ids.  A text that is null or
    empty, or that either tokenizer does not give back byte for byte, has no tokens and an
    empty digest.  Rows that repeat an id are rows of their own.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(byte_level_file, piece_file)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            joined = pc.match_substring_regex(texts, JOINED_SPACES)
            for mask, parts in ((pc.invert(joined), True), (joined, False)):
                ids, some = batch.column(0).filter(mask), texts.filter(mask)
                sizes = np.cumsum(pc.binary_length(some).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
                cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(some)] if len(some) else []
                for first, end in zip(cuts, cuts[1:]):
                    part = some.slice(first, end - first)
                    lists = pc.split_pattern(part, " ") if parts else pa.ListArray.from_arrays(
                        pa.array(np.arange(len(part) + 1), pa.int32()), part)
                    yield _block(ids.slice(first, end - first), lists, tokenizers)
        # The worker stays for later tasks; it should not keep this one's memory.
        pa.default_memory_pool().release_unused()

    # A row is megabytes long, and Parquet looks at the size of a row group only every hundred rows.
    table = stored(docs.select("doc_id", "text").mapInArrow(blocks, BLOCKS), "aligned-blocks",
                   {"parquet.block.row.count.limit": BLOCK_GROUP})
    pairs = table.select("block", F.inline(F.arrays_zip("pairs", "times")))
    counts = stored(pairs.groupBy("pairs").agg(F.sum("times").alias("n")), "pair-counts")
    b_id = F.col("pairs") % B_IDS
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("highest"))
    judged = counts.join(highest, b_id == F.col("b_id")).select(
        "pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    known = pairs.join(judged, "pairs").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("pairs", "n", "best"))).alias("known"))
    return table.drop("times").join(known, "block", "left").mapInArrow(_finish, ALIGNED)


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level and a SentencePiece vocabulary over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_documents(corpus_table(spark, tables_dir, "documents"),
                             os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
