"""Approximate reports within their stated errors, and channel profiles on channels of known behaviour."""

import collections
import math
import os

import pytest
from moodwire.plans import result_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def results(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, spark.read.parquet(f"{folder}/sentiment_output.parquet").collect()


def test_distinct_texts_are_close(spark, results):
    folder, rows = results
    texts = collections.defaultdict(list)
    for r in rows:
        texts[(r.channel, r.timestamp[:10])].append(r.text)
    got = {(r.channel, str(r.day)): r for r in result_reports.approx_distinct_texts_daily(spark, folder).collect()}
    assert set(got) == set(texts)
    errors = []
    for key, found in texts.items():
        assert got[key].messages == len(found)
        exact = len(set(found))
        errors.append(abs(got[key].distinct_texts - exact) / exact)
    assert max(errors) <= 0.1 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_close_in_rank(spark, results):
    folder, rows = results
    scores = collections.defaultdict(list)
    for r in rows:
        scores[r.channel].append(r.score)
    got = {r.channel: r for r in result_reports.approx_score_quantiles(spark, folder).collect()}
    assert set(got) == set(scores)
    for channel, found in scores.items():
        found.sort()
        n = len(found)
        assert got[channel].messages == n
        for q, value in ((0.1, got[channel].p10), (0.5, got[channel].p50), (0.9, got[channel].p90)):
            ranks = [i for i, s in enumerate(found, 1) if s == value]
            assert ranks and min(abs(i - math.ceil(q * n)) for i in ranks) <= 0.01 * n
