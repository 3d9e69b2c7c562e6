"""SentencePiece encoding as relational steps, and decoding.

Each distinct word of the corpus is encoded once.  Its substrings up to the length
of the longest piece meet the piece table in a join; what matches are the edges of
the word's lattice.  Edges are gathered by word and folded into the chosen path.
For unigram vocabularies that is the path with the highest total score (Viterbi).
Vocabularies made by merging follow another rule, so there the fold joins
neighbours in order of score, which gives the ids that SentencePiece gives.

The ids go back to the texts through a small dictionary for each block of a file's
rows, so texts are never shuffled.  A row finds its block by its position in the file,
however Spark cuts the file into tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabweather.llm.tables import corpus_table, shared_dataset, stored
from cabweather.llm.token_files import ids_in_place
from cabweather.sources.storage import run_folder

SPACE = "▁"           # stands for a space in pieces
WORDS = r" *[^ ]+| +"
# Letters apart from other characters, for vocabularies whose pieces never mix them.
LETTER_RUNS = r" *[^\W\d_¹²³¼½¾]+| *(?:[^\w ]|[\d_¹²³¼½¾])+| +"
BLOCK_ROWS = 1 << 14    # rows of a file that share a dictionary
BATCH_TEXTS = 2000     # texts whose words are held at once
MOST_UNITS = 1_000_000 # that a task gathers for a block before it hands them on
TASK_UNITS = 50_000    # units a task takes; their edges need a hundred times the room
MOST_TASKS = 20_000    # of one stage; with more units, tasks take more of them and spill
ENCODED = "doc_id long, n_tokens long, ids array<int>, restored boolean"


@cache
def _model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def piece_rows(model: SentencePieceProcessor) -> list[tuple[str, int, float]]:
    """``piece``, ``id`` and ``score`` of the pieces that texts are cut into."""
    return [(model.id_to_piece(i).replace(SPACE, " "), i, model.get_score(i))
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def unit_pattern(pieces: list[str]) -> str:
    """The finest pattern whose parts no piece crosses."""
    finest = re.compile(LETTER_RUNS)
    return LETTER_RUNS if all(len(finest.findall(p)) == 1 for p in pieces) else WORDS


def _in_blocks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``block`` of each row; rows that come from no file are stored."""
    at = F.floor(F.col("_metadata.row_index") / BLOCK_ROWS)
    columns = ["doc_id", "text", F.xxhash64("_metadata.file_path", at).alias("block")]
    try:
        return docs.select(*columns)
    except AnalysisException:      # only rows read from files have a position
        return stored(docs.select("doc_id", "text"), "texts").select(*columns)


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The block of each stretch of rows, and the rows, a few at a time."""
    blocks = batch["block"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
    for first, end in zip(cuts, cuts[1:]):
        for at in range(first, end, BATCH_TEXTS):
            yield int(blocks[at]), batch.slice(at, min(BATCH_TEXTS, end - at))


def _words(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array, pa.ListArray]]:
    """Ids, texts and words of the rows that have text.

    A word comes without the space before it; further spaces belong to the word they stand
    before.
    """
    texts = pc.replace_substring(batch["text"].fill_null(""), SPACE, " ")
    spaced = pc.match_substring_regex(texts, "  |^ | $")
    filled = pc.not_equal(texts, "")
    for mask, split in ((pc.and_not(filled, spaced), lambda t: pc.split_pattern(t, " ")),
                        (pc.and_(filled, spaced), lambda t: pa.array(
                            [[w[1:] for w in re.findall(WORDS, " " + x)] for x in t.to_pylist()], pa.list_(pa.string())))):
        some = texts.filter(mask)
        if len(some):
            yield batch["doc_id"].filter(mask), some, split(some)


def lattices(units: DataFrame, pieces: DataFrame) -> DataFrame:
    """``unit`` and its ``edges`` (score, start, length, id), best score first.

    ``units`` are distinct.  A character without a piece has an edge without an id,
    so a path always exists.  Substrings end where no piece with their first three
    characters is longer.  The piece table has the size of the vocabulary, which
    does not grow with the corpus, and is copied to every task.
    """
    heads = (pieces.where("char_length(piece) > 2").groupBy(F.substring("piece", 1, 3).alias("head"))
             .agg(F.max(F.char_length("piece")).alias("reach")))
    starts = (units.select("unit", F.explode(F.sequence(F.lit(0), F.char_length("unit") - 1)).alias("start"))
              .withColumn("head", F.substring("unit", F.col("start") + 1, F.lit(3)))
              .join(F.broadcast(heads), "head", "left"))
    spans = starts.select("unit", "start", F.explode(F.sequence(F.lit(1), F.least(
        F.coalesce("reach", F.lit(2)), F.char_length("unit") - F.col("start")))).alias("length"))
    cut = spans.withColumn("piece", F.substring("unit", F.col("start") + 1, F.col("length")))
    return (cut.join(F.broadcast(pieces), "piece", "left").where("id is not null or length = 1")
            .groupBy("unit").agg(F.sort_array(F.collect_list(F.struct(
                (-F.col("score")).alias("cost"), "start", "length", "id"))).alias("edges")))


def merged_paths(lattice: DataFrame) -> DataFrame:
    """``unit`` and ``path``: the edges left after joining neighbours, best score first.

    The state has a ``1`` for every border between tokens and a ``0`` inside them.
    An edge applies if just one border lies inside it.
    """
    inside = lambda marks, e: F.replace(F.substring(marks, e["start"] + 2, e["length"] - 1), F.lit("0"), F.lit(""))
    border = lambda marks, at: F.substring(marks, at + 1, F.lit(1)) == "1"
    ends = lambda marks, e: border(marks, e["start"]) & border(marks, e["start"] + e["length"])

    def join(marks: Column, e: Column) -> Column:
        return F.when((inside(marks, e) == "1") & ends(marks, e), F.overlay(
            marks, F.repeat(F.lit("0"), e["length"] - 1), e["start"] + 2)).otherwise(marks)

    longer = F.filter("edges", lambda e: e["length"] > 1)
    marked = lattice.withColumn("marks", F.aggregate(
        longer, F.repeat(F.lit("1"), F.char_length("unit") + 1), join))
    marks = F.col("marks")
    return marked.select("unit", F.filter(
        "edges", lambda e: (inside(marks, e) == "") & ends(marks, e)).alias("path"))


def best_paths(lattice: DataFrame) -> DataFrame:
    """``unit`` and ``path``: the edges with the lowest total cost; the first of equal ones.

    A character without a piece costs more than any whole path of pieces.
    """
    state = "array<struct<cost:double,path:array<struct<cost:double,start:int,length:int,id:int>>>>"
    by_start = F.array_sort("edges", lambda a, b: a["start"] - b["start"])
    first = F.transform(F.sequence(F.lit(0), F.char_length("unit")), lambda at: F.struct(
        F.when(at == 0, 0.0).alias("cost"), F.array().alias("path"))).cast(state)

    def step(best: Column, e: Column) -> Column:
        before, end = F.get(best, e["start"]), e["start"] + e["length"]
        cost = before["cost"] + F.coalesce(e["cost"], F.lit(1e9))
        return F.transform(best, lambda b, at: F.when(
            (at == end) & (b["cost"].isNull() | (cost < b["cost"])),
            F.struct(cost.alias("cost"), F.array_append(before["path"], e).alias("path"))).otherwise(b))

    return lattice.select("unit", F.get(
        F.aggregate(by_start, first, step), F.char_length("unit"))["path"].alias("path"))


def encoded_units(units: DataFrame, pieces: DataFrame, merges: bool, first_byte: int) -> DataFrame:
    """``unit`` and its ``ids``; characters without a piece become their UTF-8 bytes."""
    paths = (merged_paths if merges else best_paths)(lattices(units, pieces))
    placed = paths.select("unit", F.array_sort(F.transform("path", lambda e: F.struct(
        e["start"].alias("start"), e["length"].alias("length"), e["id"].alias("id")))).alias("path"))

    def as_bytes(e: Column) -> Column:
        digits = F.hex(F.encode(F.substring("unit", e["start"] + 1, e["length"]), "UTF-8"))
        return F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(2)), lambda at: F.conv(
            F.substring(digits, at, F.lit(2)), 16, 10).cast("int") + first_byte)

    return placed.select("unit", F.flatten(F.transform("path", lambda e: F.when(
        e["id"].isNotNull(), F.array(e["id"])).otherwise(as_bytes(e)))).alias("ids"))


def encoded_documents(docs: DataFrame, model_file: str, merges: bool = True) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` of every text and whether they decode to it.

    A null or empty text has no ids.  The sign that stands for a space in pieces is
    read as a space, as SentencePiece does.  ``merges`` is false for unigram models.
    """
    spark, model = docs.sparkSession, _model(model_file)
    rows = piece_rows(model)
    pattern = unit_pattern([r[0] for r in rows])
    pieces = spark.createDataFrame(rows, "piece string, id int, score double")
    docs = _in_blocks(docs)

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(pattern).findall
        seen: set[str] = set()
        current = None

        def gathered() -> pa.RecordBatch:
            found = pa.array(sorted(seen), pa.string())    # neighbours alike take less room
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), current)), found], ["block", "unit"])

        for batch in batches:
            for block, part in _parts(batch):
                if seen and (block != current or len(seen) > MOST_UNITS):
                    yield gathered()
                current = block
                for _, _, words in _words(part):
                    words = pc.unique(words.flatten()).to_pylist()
                    # A word of letters alone is one unit.
                    seen.update([" " + word for word in words if word.isalpha()])
                    seen.update([unit for word in words if not word.isalpha() for unit in find(" " + word)])
        if seen:
            yield gathered()
        # The worker stays for later tasks; it should not keep this one's memory.
        pa.default_memory_pool().release_unused()

    used = stored(docs.mapInArrow(units, "block long, unit string"), "text-units")
    tasks = min(used.count() // TASK_UNITS + 1, MOST_TASKS)     # the count reads only the files' ends
    distinct = used.select("unit").repartition(tasks, "unit").distinct()
    # Ids as bytes of fixed width, which take less room on their way than arrays.
    kind = np.dtype(">u2" if model.get_piece_size() <= 1 << 16 else ">u4")
    packed = F.unhex(F.array_join(F.transform("ids", lambda i: F.lpad(F.hex(i), 2 * kind.itemsize, "0")), ""))
    ids = stored(encoded_units(distinct, pieces, merges, model.piece_to_id("<0x00>")).select(
        "unit", packed.alias("ids")), "unit-ids")
    folder = run_folder(spark, "block-dictionaries")
    used.join(ids, "unit").repartition("block").sortWithinPartitions("block", "unit").write.partitionBy("block").parquet(
        folder, compression="zstd")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, find = Decoder(_model(model_file)), re.compile(pattern).findall
        current, known = None, {}
        for batch in batches:
            for block, part in _parts(batch):
                if block != current:
                    known.clear()
                    current, known = block, _dictionary(f"{folder}/block={block}")
                empty = part["doc_id"].filter(pc.equal(part["text"].fill_null(""), ""))
                if len(empty):
                    yield _encoded(empty, np.zeros(0, np.int32), np.zeros(len(empty) + 1, np.int64), np.ones(len(empty), bool))
                for doc_ids, texts, words in _words(part):
                    coded = words.flatten().dictionary_encode()
                    parts = [known.get(w) or b"".join([known[u] for u in find(w)])
                             for w in [" " + w for w in coded.dictionary.to_pylist()]]
                    ids, ends = ids_in_place(parts, kind, coded.indices.to_numpy(), words.offsets.to_numpy())
                    yield _encoded(doc_ids, ids.astype(np.int32), ends, decode.gives_back(ids, ends, texts))

    return docs.mapInArrow(assemble, ENCODED)


def _encoded(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, restored: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
         pa.array(restored)], ["doc_id", "n_tokens", "ids", "restored"])


def _dictionary(folder: str) -> dict[str, bytes]:
    known = {}
    for batch in shared_dataset(folder).to_batches(columns=["unit", "ids"]):
        known.update(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
    return known


class Decoder:
    """Turns ids back into the UTF-8 bytes of their text."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                  else b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
                  for i in range(model.get_piece_size())]
        self.size = np.array([len(p) for p in pieces])
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def __call__(self, ids: np.ndarray) -> bytes:
        """The text, without the space that encoding puts before it."""
        return self._bytes(ids).tobytes()[1:]

    def _bytes(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.size[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.begin[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]

    def gives_back(self, ids: np.ndarray, ends: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Whether the ids between neighbouring ``ends`` decode to each of the texts."""
        sizes = np.append(0, np.cumsum(self.size[ids]))[ends]
        whole = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy() + 1))
        if (sizes != whole).any():
            return np.array([self(ids[a:b]) == text.encode() for a, b, text in zip(
                ends[:-1].tolist(), ends[1:].tolist(), texts.to_pylist(), strict=True)])
        expected = pc.binary_join_element_wise("", texts, " ")
        data = np.frombuffer(expected.buffers()[2], np.uint8)[:whole[-1]]
        return np.logical_and.reduceat(self._bytes(ids) == data, whole[:-1])


def piece_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encoded_documents(corpus_table(spark, tables_dir, "documents"), piece_file())


def encode_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of the given documents."""
    return encoded_documents(docs, piece_file())
