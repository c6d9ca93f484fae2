import math
import random

import pytest
from pyspark.sql import functions as F

from moodwire.llm.nearest import top_k


@pytest.mark.parametrize("shard_rows", [8192, 90])
def test_equals_scoring_every_pair(spark, shard_rows):
    rng = random.Random(2)
    rows = [(i, [round(rng.gauss(0, 1), 1) for _ in range(3)]) for i in range(700)]
    rows += [(700 + i, rows[i][1]) for i in range(0, 80, 5)] + [(900, None), (910, [1.0, None, 2.0]), (920, [1.0, math.nan, 2.0])]
    rows += [(930, [math.inf, 0.0, 0.0]), (940, [1.0]), (941, [2.0]), (950, []), (960, [3e7, 0.0, -3e7])]
    got = {}
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, shard string")
    for r in top_k(vectors, F.col("id") % 10 == 0, 5, shard_rows=shard_rows).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(
        x is not None and math.isfinite(x) for x in v)]
    want = {}
    for q, a in whole:
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q and len(a) == len(b))
            if scores:
                want[q] = {k + 1: (i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert got == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(empty, F.col("id") % 50 == 0, 5).count() == 0
