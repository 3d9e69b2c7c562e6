"""Encodings against their libraries, exact round trips, page texts and licences."""

import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabweather.llm import licenses, pages, pieces, token_files
from cabweather.llm.tables import stored


def test_piece_ids_equal_the_library(odd_docs, no_docs):
    model = SentencePieceProcessor(model_file=pieces.piece_file())
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for docs in (stored(odd_docs, "docs"), odd_docs):      # rows from files, and others
        rows = pieces.encoded_documents(docs, pieces.piece_file()).collect()
        assert len(rows) == len(texts)
        assert all(row.ids == model.encode(texts[row.doc_id]) and row.restored for row in rows)
    assert pieces.encoded_documents(stored(no_docs, "docs"), pieces.piece_file()).count() == 0


def test_files_may_be_cut_anew_between_the_passes(spark):
    model = SentencePieceProcessor(model_file=pieces.piece_file())
    texts = [f"Text {k} of many, {k * k} words long: v{k % 97}x" for k in range(40_000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"cut-anew-{os.getpid()}")
    table.write.option("parquet.block.size", 100_000).parquet(folder)
    encoded = pieces.encoded_documents(spark.read.parquet(folder), pieces.piece_file())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60000")
    try:
        assert encoded.rdd.getNumPartitions() > 1
        found = {r.doc_id: r for r in encoded.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [found[k].ids for k in range(len(texts))] == model.encode(texts)
    assert all(r.restored for r in found.values())


def test_best_scoring_path_of_a_unigram_vocabulary(spark):
    table = spark.createDataFrame([("a", 0, -2.0), ("b", 1, -2.0), ("ab", 2, -3.0), ("aba", 3, -6.5), ("ba", 4, -2.5)],
                                  "piece string, id int, score double")
    units = spark.createDataFrame([("aba",), ("abab",), ("a?b",)], "unit string")
    got = {r.unit: r.ids for r in pieces.encoded_units(units, table, False, 10).collect()}
    assert got == {"aba": [0, 4], "abab": [2, 2], "a?b": [0, 10 + ord("?"), 1]}


@pytest.mark.parametrize("bit_planes", [False, True])
def test_token_files_return_what_was_written(odd_docs, scratch, bit_planes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    written = token_files.write_token_files(odd_docs, scratch, path, bit_planes=bit_planes)
    got = {r.doc_id: r for r in token_files.read_token_files(written).collect()}
    start = 0
    for doc in odd_docs.orderBy("doc_id").collect():
        ids = np.array(Tokenizer.from_file(path).encode(doc.text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(got[doc.doc_id])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_a_range_of_ids_is_read_alone(scratch):
    ids = np.random.default_rng(1).integers(0, 50_000, 200_000).astype(np.uint32)
    writer = token_files.IdWriter(f"{scratch}/one.bin")
    writer.add(1, ids[:90_001])
    writer.add(2, ids[90_001:])
    assert writer.close() == 200_000
    reader = token_files.IdReader(f"{scratch}/one.bin")
    assert (reader.ids(65_000, 140_000) == ids[65_000:140_000]).all() and len(reader.ids(5, 5)) == 0


def page(body, k):
    return (f"<html><head><title>t</title><script>x='</p>'</script></head><body><nav>Home {k}</nav><div class='ad'>Buy</div>"
            f"{body}<div class='comments'><p>First!</p></div><footer>end {k}</footer></body>")


def test_page_texts(spark):
    # A made-up host whose articles all carry the same line, and pages that are not well formed.
    rows = [(k, f"http://h.example/{k}", page(
        f"<article><h1>Title {k}</h1><p>Share this<p>Body&nbsp;of\n <b>page</b> {k} &amp; more</article>", k))
        for k in range(12)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://one.example/", page("<p>No article <i>here</i><p>Two", 1)),
             (23, "http://one.example/2", "<div>" * 3000 + "deep")]
    got = {r.page_id: r.text for r in pages.extracted(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == f"Title {k}\n\nBody of page {k} & more" for k in range(12))
    assert (got[20], got[21], got[22], got[23]) == ("", "", "No article here\n\nTwo", "deep")


def test_templates_of_hosts_with_several_layouts(spark):
    # A made-up host: an empty and an error page come first, then stories and products.
    story = "<body><div><section><p>Call us now</p></section><section><p>Story {0}</p><p>Tell a friend</p></section></div>"
    product = "<body><table><tr><td>Product {0}<td>Free delivery</table><form></form>"
    rows = [(0, None), (1, "<h1>Not found</h1>")]
    rows += [(k, (story if k % 2 else product).format(k)) for k in range(2, 42)]
    got = {r.page_id: r.text for r in pages.extracted(spark.createDataFrame(
        [(k, f"http://two.example/{k}", html) for k, html in rows], "page_id long, url string, html string")).collect()}
    assert got == {0: "", 1: "Not found"} | {k: f"{'Story' if k % 2 else 'Product'} {k}" for k in range(2, 42)}


def text_blocks(html):
    return [text for _, text in pages.Page(html).content()]


def test_classes_about_comments_do_not_drop_the_page():
    html = ("<body class='single showing-comments'><article class='post no-comments'><p>Story</p>"
            "<article class='comment-body'><p>First!</p></article></article></body>")
    assert text_blocks(html) == ["Story"]
    assert text_blocks("<main id='comments'><div class='post comments-open'>Kept</div></main>") == ["Kept"]


def test_parts_that_hold_the_article_stay():
    # Made-up pages in layouts that some web frameworks write.
    long = "<p>" + "Story goes on. " * 9 + "</p>"
    said = " ".join(["Story goes on."] * 9)
    form = f"<form id='main'><div class='menu'>Home</div><label>Find</label><select><option>A</select>{long}<button>Go</button></form>"
    assert text_blocks(f"<body>{form}<form><p>Sign up</p></form></body>") == [said]
    for name in ("container right-sidebar", "content-with-sidebar", "post share-buttons-enabled", "has-banner", "right-sidebar"):
        assert text_blocks(f"<div class='{name}'>{long}</div><div class='sidebar'>Links</div>") == [said]
    inside = "<section class='{}'><p>More</p></section>"
    for name in ("related-work", "share-price", "notice-period"):
        assert text_blocks(f"<article>{long}{inside.format(name)}</article>") == [said, "More"]
    for name in ("related-posts", "share-buttons", "post-comments", "site-notice", "comment-list big", "ad-slot"):
        assert text_blocks(f"<article>{long}{inside.format(name)}</article>") == [said]
    comments = "<div class='comments'>" + "<p>So true, so very true indeed.</p>" * 40 + "</div>"
    assert text_blocks(f"<body>{long}{comments}</body>") == [said]


@pytest.mark.parametrize("n", [2, 7, 12])
def test_shared_headings_stay_and_shared_notes_go(spark, n):
    # A made-up host of papers; one of them is there in two versions.
    paper = ("<article><h1>Paper {0}</h1><h2>Abstract</h2><p>About thing {0}, at length</p><p>Cite this page</p>"
             "<h2>References</h2><p>Book {0}</p>{1}<h3>Read on</h3></article>")
    rows = [(k, f"http://papers.example/{k}", paper.format(k, "")) for k in range(n)]
    rows.append((n, f"http://papers.example/{n}", paper.format(0, "<p>Corrected</p>")))
    got = {r.page_id: r.text.split("\n\n") for r in pages.extracted(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(n):
        assert got[k] == [f"Paper {k}", "Abstract", f"About thing {k}, at length", "References", f"Book {k}"]
    assert got[n] == [*got[0], "Corrected"]


def test_two_versions_of_an_article_are_no_template(spark):
    # A made-up host with one article, there twice.
    body = "".join(f"<p>{'Sentence %d of the story goes on. ' % k * 5}</p>" for k in range(5))
    rows = [(k, "http://one.example/", f"<article>{body}<p>Version {k}</p></article>") for k in range(2)]
    got = [r.text.split("\n\n") for r in pages.extracted(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert [len(blocks) for blocks in got] == [6, 6]


def test_deep_nesting_closes_in_step():
    deep = "<div>" * 70 + "<p>Deep</p><script>x()</script><nav>Menu</nav>" + "</div>" * 70
    assert text_blocks(f"<div><article>{deep}<p>After</p></article></div>") == ["Deep", "After"]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", "print(1)"), ("a/b/y.py", None),
             ("a/b/c/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/c/z.py", ""),
             ("a/own.py", "# Licensed under CC BY-NC 4.0.\ncode"), ("d/e.py", "text"), (None, "x")]
    got = {r.path: (r.license, r.licensed_by) for r in licenses.file_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/x.py"] == got["a/b/y.py"] == ("MIT", "a/LICENSE")
    assert got["a/b/c/z.py"] == ("Apache-2.0", "a/b/c/COPYING")
    assert got["a/own.py"] == ("CC-BY-NC-4.0", "a/own.py") and got["d/e.py"] == got[None] == (None, None)


def test_whole_licence_texts_and_notices_in_long_lines(spark):
    words = " ".join(f"word{i}" for i in range(60))
    files = [(f"{name}/LICENSE", f"Copyright 2020 Jane Doe\n\n{text}") for name, text in licenses.licence_texts()]
    files += [(f"{name}/src/x.py", "print(1)") for name, _ in licenses.licence_texts()]
    files += [("long.txt", f"{words} Licensed under the Apache License, Version 2.0. {words}"),
              ("prose.txt", f"The driver lost the licence and the permission to drive. {words}")]
    got = {r.path: r.license for r in licenses.file_licenses(
        spark.createDataFrame(files, "path string, text string")).collect()}
    assert got.pop("long.txt") == "Apache-2.0" and got.pop("prose.txt") is None
    assert all(licence == path.split("/")[0] for path, licence in got.items()) and len(got) > 20


def test_identifiers_and_denied_licences(spark):
    # Made-up file headers.
    texts = {"MIT": "# SPDX-License-Identifier: MIT", "GPL-2.0": "/* SPDX-License-Identifier: GPL-2.0-or-later */",
             "Apache-2.0": "// SPDX-License-Identifier: (Apache-2.0 OR MIT)",
             "none": "This file is not licensed under the MIT License.", "other": "SPDX-License-Identifier: Own-1.0"}
    got = {r.path: r.license for r in licenses.file_licenses(
        spark.createDataFrame(list(texts.items()), "path string, text string")).collect()}
    assert got == {name: name if name[0].isupper() else None for name in texts}
