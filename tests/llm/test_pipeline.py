"""The whole corpus pipeline on a small made-up table: every stage's decision takes effect."""

import os

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cabweather.llm import pieces
from tests.llm.conftest import DOCS


def test_every_stage_takes_effect(spark, scratch):
    text = lambda name, n=120: " ".join(f"{name}{i}" for i in range(n))
    leak = text("exam", 30)
    # Made-up documents: plain, too short, a near copy, a benchmark leak, a password, and null.
    texts = {1: text("plain"), 2: "too short", 3: text("plain").replace("plain7 ", "changed "),
             4: f"{text('school')} {leak} {text('after')}",
             5: f"{text('notes')} password = Zx9Qw8Er7Ty6Ui5Op4 {text('more')}", 6: None, 7: text("other")}
    rows = [(i, t, "en", f"host{i}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet"))

    left, docs = {}, spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id for r in docs.collect()}
    assert list(left.values()) == [{1, 3, 4, 5, 7}, {1, 4, 5, 7}, {1, 5, 7}, {1, 5, 7}]

    expected = {i: texts[i].replace("Zx9Qw8Er7Ty6Ui5Op4", "[secret]") for i in (1, 5, 7)}
    model = SentencePieceProcessor(model_file=pieces.piece_file())
    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, scratch).collect()}
    assert found == {i: model.encode(t) for i, t in expected.items()}
