"""Hard negatives against a plain search over all pairs."""

import math
import random

from cabweather.llm import hard_negatives as negatives

ROWS = "vec_id long, label int, embedding array<float>, score string"


def brute(rows, is_anchor):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, label, v in rows:
        if is_anchor(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows)
            for p, j, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
                window = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
                found |= {(i, j, k + 1, s[1], -p, -s[0]) for k, s in enumerate(window[:5])}
    return found


def made_up_rows():
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(400):
        centre = centres[0] if i % 3 == 0 else centres[i % 4]    # a third of all rows are alike
        vector = list(centre) if i % 3 == 0 else [round(x + rng.gauss(0, .4), 2) for x in centre]
        rows.append((i, rng.randrange(3), vector, "x"))
    rows += [(400, None, [1.0] * 12, "x"), (401, 1, None, "x"), (402, 1, [], "x"), (403, 1, [1.0, 2.0], "x"),
             (404, 2, [None] * 12, "x"), (405, 2, [math.nan] + [1.0] * 11, "x"), (406, 2, [math.inf] * 12, "x")]
    return rows


def test_equals_a_search_over_all_pairs(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, ROWS).repartition(5)
    found = negatives.hard_negatives(table, table.where("vec_id % 10 < 3"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == brute(rows, lambda i: i % 10 < 3)


def test_anchors_without_company_have_no_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert negatives.hard_negatives(empty, empty).count() == 0
    alone = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 2, [1.0], "x")], ROWS)
    assert negatives.hard_negatives(alone, alone).count() == 0
