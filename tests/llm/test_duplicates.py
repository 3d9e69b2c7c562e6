"""Near-duplicates, repeated strings and benchmark leaks against brute force."""

import random
import re
from itertools import combinations

from cabweather.llm import contamination, near_duplicates, shingle_join
from cabweather.llm.graph import components
from tests.llm.conftest import DOCS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n=5):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_groups(texts, percent, n=5):
    sets, root = [shingles(t, n) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_equal_brute_force(spark, odd_docs):
    rng = random.Random(3)
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    texts = [r.text for r in odd_docs.collect()] + [edited(base, k % 9, rng) for k in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for percent in (80, 85):
        got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, percent).collect()}
        assert [got[i].component_id for i in range(len(texts))] == brute_groups(texts, percent)
        assert all(got[i].n_shingles == len(shingles(t)) for i, t in enumerate(texts))


def test_blocks_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = [edited(base, k % 6, rng) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [got[i] for i in range(60)] == brute_groups(texts, 80)


def test_joined_documents_equal_brute_force(spark, odd_docs, monkeypatch):
    rng = random.Random(7)
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    texts = [r.text for r in odd_docs.collect()] + [edited(base, k % 9, rng) for k in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for block_documents in (2000, 20):      # one block, and many that exchange documents
        monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", block_documents)
        got = {r.doc_id: r for r in shingle_join.joined_documents(docs).collect()}
        assert [got[i].component_id for i in range(len(texts))] == brute_groups(texts, 85, 4)
        assert all(got[i].n_shingles == len(shingles(t, 4)) for i, t in enumerate(texts))


def test_components_take_few_jobs(spark):
    chain = [(k, k + 1) for k in range(40)]
    stars = [(900, k) for k in range(100, 300)] + [(300, k) for k in range(301, 500)]
    edges = spark.createDataFrame([*chain, *stars, (950, 900), (7, 7), (8, 7), (999, 999)], "a long, b long")
    spark.sparkContext.setJobGroup("components", "components of a small graph")
    found = {r.node: r.component for r in components(edges).collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("components")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys([*range(100, 300), 900, 950], 100),
                     **dict.fromkeys(range(300, 500), 300)}
    assert len(jobs) <= 60, len(jobs)


def brute_removed(texts, length):
    seen, kept = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(part)
        kept.append((bytes(c for c, g in zip(data, gone, strict=True) if not g), len(re.findall(b"\1+", gone))))
    return kept


def test_leaks_survive_changed_words(spark, odd_docs):
    rng = random.Random(6)
    text = lambda name, n: [f"{name}{rng.randrange(5000)}" for _ in range(n)]
    items = [text("q", n) for n in (12, 30, 60)]
    leaked = [edited(item, max(1, len(item) // 12), rng) for item in items]
    docs = [(i, " ".join(text("d", 50)) + " " + t + " tail", "en", "s", 0) for i, t in enumerate(leaked)]
    docs += [(10 + i, " ".join(text("d", 90)), "en", "s", 0) for i in range(20)]
    rows = [(i, " ".join(x)) for i, x in enumerate(items)] + [(7, None), (8, ""), (9, "plain1 plain2")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(docs, DOCS).union(odd_docs.where("doc_id > 3")), benchmark)
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {(0, 0, 50), (1, 1, 50), (2, 2, 50)}


def test_every_place_of_a_changed_word_is_found(spark):
    items = [(n, " ".join(f"q{n}x{k}" for k in range(n))) for n in range(5, 14)]
    leaks, expected = [], set()
    for n, text in items:
        words = text.split()
        for places in combinations(range(n), n - -(-4 * n // 5)):
            leaks.append(" ".join(["before", *("changed" if k in places else w for k, w in enumerate(words)), "after"]))
            expected.add((len(leaks) - 1, n))
    found = contamination.contaminated(spark.createDataFrame(list(enumerate(leaks)), "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
