"""Alignment of two tokenizers against encoding and comparing every text by itself."""

import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabweather.llm import token_alignment
from cabweather.llm.tables import corpus_table


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, both = token_alignment._byte_letters(), []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups = []
        if text and b"".join(bytes_a) == (" " + text).encode() == b"".join(bytes_b):
            i = j = end_a = end_b = 0
            while i < len(ids_a):
                first_i, first_j = i, j
                while i == first_i or j == first_j or end_a != end_b:
                    if end_a <= end_b:
                        end_a += len(bytes_a[i])
                        i += 1
                    else:
                        end_b += len(bytes_b[j])
                        j += 1
                groups.append((ids_a[first_i:i], ids_b[first_j:j]))
        both.append(groups)
    counts = Counter((x[-1], y[-1]) for groups in both for x, y in groups)
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    rows = []
    for groups in both:
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                     sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return rows


def aligned(docs):
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.aligned_documents(
        docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return {r.doc_id: tuple(r)[1:] for r in found.collect()}


def test_odd_texts_equal_plain_alignment(spark, odd_docs, no_docs):
    made_up = ["  two  spaces ", " ", "a \n b\n\n c", "<|endoftext|> <s> <0x41>", "wide　 space", "tab\t end ", "\x00 nul"]
    texts = [r.text for r in odd_docs.collect()] + made_up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = aligned(docs)
    assert [got[i] for i in range(len(texts))] == plain_alignment(texts)
    assert aligned(no_docs) == {}


def test_documents_equal_plain_alignment(spark, data_root):
    docs = corpus_table(spark, os.path.join(data_root, "sf0.001"), "documents").select("doc_id", "text").collect()
    got = aligned(spark.createDataFrame(docs, "doc_id long, text string").repartition(4))
    assert [got[r.doc_id] for r in docs] == plain_alignment([r.text for r in docs])


def test_whole_texts_are_encoded_in_small_parts_and_not_kept():
    folder = os.environ["TOKENIZER_DIR"]
    both = token_alignment.Tokenizers(
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    encoded, align = [], both._align
    both._align = lambda words: encoded.append(sum(map(len, words))) or align(words)
    texts = [f"made up  text {k} " * 1000 for k in range(40)]
    found = both.aligned([*texts, "word"])
    assert max(encoded) <= token_alignment.BATCH_CHARS
    assert found == [align([w])[0] for w in [*texts, "word"]]
    assert list(both.known) == ["word"]
