import math

import numpy as np
import pytest

from moodwire.llm.embedding_duplicates import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def brute(rows, least=0.98):
    """Number of links and smallest reachable id of every row, from all pairs."""
    def unit(v):
        usable = v is not None and None not in v and all(map(math.isfinite, v)) and any(v)
        return np.array(v) / max(map(abs, v)) / np.linalg.norm(np.array(v) / max(map(abs, v))) if usable else None
    units = [unit(v) if label is not None else None for _, v, label, _ in rows]
    near = [[j for j, w in enumerate(units) if i != j and u is not None and w is not None and len(u) == len(w)
             and rows[i][2] == rows[j][2] and u @ w >= least] for i, u in enumerate(units)]
    found, seen = [None] * len(rows), set()
    for i in range(len(rows)):
        if i not in seen:
            group, ahead = {i}, [i]
            while ahead:
                new = set(near[ahead.pop()]) - group
                group |= new
                ahead += new
            seen |= group
            for j in group:
                found[j] = (rows[j][0], len(near[j]), min((rows[k][0] for k in group if rows[k][0] is not None), default=None))
    return sorted(found, key=str)


def made_up_vectors():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 24))
    rows = [(i, (centres[i % 60] + rng.normal(size=24) * rng.choice([0.02, 0.12, 0.2])).tolist(), i % 3, "x") for i in range(500)]
    crowd = centres[0]  # a third of all rows lie close together
    rows += [(1000 + i, (crowd + rng.normal(size=24) * 0.1).tolist(), 0, "x") for i in range(300)]
    rows += [(2000 + i, rows[4][1], 1, "x") for i in range(20)]
    odd = [None, [], [0.0] * 24, [1.0, None], [math.nan] * 24, [math.inf] + [0.0] * 23, [1.0], [2.0], [-1.0], [1e200] * 24, [3e200] * 24, [1e-300] * 24]
    rows += [(3000 + i, v, 1, "x") for i, v in enumerate(odd)]
    return rows + [(3100, rows[0][1], None, "x"), (None, rows[0][1], 0, "x"), (None, [5.0, 1.0], 0, "x"), rows[7], (7, rows[9][1], 0, "x")]


@pytest.mark.parametrize("tile_rows", [2048, 50])
def test_equals_comparing_all_pairs(spark, tile_rows):
    rows = made_up_vectors()
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), tile_rows=tile_rows)
    assert sorted(map(tuple, got.collect()), key=str) == brute(rows)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    unusable = spark.createDataFrame([(1, None, 2, ""), (2, [0.0], 2, "")], SCHEMA)
    assert {tuple(r) for r in near_duplicate_vectors(unusable).collect()} == {(1, 0, 1), (2, 0, 2)}
