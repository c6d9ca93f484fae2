"""Lexicon scoring, lexicon cleaning and UTC second text."""

import datetime as dt
import math

import brute
from pyspark.sql import functions as F

from moodwire.functions.timefmt import utc_second_text
from moodwire.operators.lexicon import normalized_lexicon
from moodwire.operators.score import LexiconScorer, PandasModelScorer

T0 = dt.datetime(2025, 1, 1)


def _lexicon(spark, rows):
    return spark.createDataFrame(rows, "term string, valence int, updated_at timestamp")


def test_normalized_lexicon_rules(spark):
    rows = [(" Good ", 1, T0), ("good", 3, T0 + dt.timedelta(days=1)), (":smile:", 2, T0),
            ("sad", None, T0 + dt.timedelta(days=2)), ("sad", -2, T0), ("", 1, T0), (":", 1, T0),
            ("tie", 2, T0), ("tie", -1, T0), ("tie", None, T0)]
    got = {r.term: r.valence for r in normalized_lexicon(_lexicon(spark, rows)).collect()}
    assert got == {"good": 3, "smile": 2, "tie": -1}
    assert got == brute.normalize_lexicon(rows)


def test_hand_computed_scores(spark):
    # Lexicon and texts are made up for the test.
    lex = _lexicon(spark, [("good", 2, T0), ("bad", -2, T0), ("smile", 2, T0)])
    texts = ["Good. Bad!", "good good", "", "<@U1|bad> :smile:", "GOOD\nbad", None, "good’s"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: (r.score, r.magnitude) for r in LexiconScorer(lex)(df, "text").collect()}

    def q(v):
        return round(1000 * v / math.sqrt(v * v + 15))

    assert got[0] == (0.0, 2 * q(2) / 1000)
    assert got[1] == (q(4) / 1000, q(4) / 1000)
    assert got[2] == (0.0, 0.0)
    assert got[3] == (q(2) / 1000, q(2) / 1000)
    assert got[4] == (0.0, 2 * q(2) / 1000)
    assert got[5] == (None, None)
    assert got[6] == (0.0, 0.0)


def test_scores_match_plain_python_with_a_large_lexicon(spark):
    lex_rows = [(f"term{'x' * (i % 7)}{chr(97 + i % 26)}_{''.join(chr(97 + int(d)) for d in str(i))}", 1, T0) for i in range(60_000)] + [("good", 2, T0), ("bad", -3, T0), ("don't", -1, T0), ("é", 1, T0)]
    lex = _lexicon(spark, lex_rows)
    texts = ["good bad. don't!", "É good <b>bad</b>", "?!.", "bad\n\nbad good", "x" * 5000 + " good"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    inline = {r.id: (r.score, r.magnitude) for r in LexiconScorer(lex)(df, "text").collect()}
    plain = brute.normalize_lexicon(lex_rows)
    for i, t in enumerate(texts):
        assert inline[i] == brute.score(t, plain)
        assert -1.0 <= inline[i][0] <= 1.0 and inline[i][1] >= 0.0


def test_custom_model_hook(spark):
    import pandas as pd

    def load():
        return {"good": 0.5}

    def predict(model, texts):
        score = pd.to_numeric(texts.map(
            lambda t: None if t is None or "fail" in t else model["good"] * t.count("good")), errors="coerce")
        return pd.DataFrame({"score": score, "magnitude": score.abs()})

    df = spark.createDataFrame([(1, "good good"), (2, "fail"), (3, None)], "id int, text string")
    got = {r.id: (r.score, r.magnitude) for r in PandasModelScorer(load, predict)(df, "text").collect()}
    assert got == {1: (1.0, 1.0), 2: (None, None), 3: (None, None)}


def test_utc_second_text(spark):
    values = [1700000000.0001, 1700000000.9999, -0.0005, -1.5, float("nan"), float("inf"), 1e300, -7e10, 0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, ts double")
    got = {r.id: r.t for r in df.select("id", utc_second_text(F.col("ts")).alias("t")).collect()}
    assert got[0] == got[1] == "2023-11-14 22:13:20"
    assert got[2] == "1970-01-01 00:00:00"
    assert got[3] == "1969-12-31 23:59:58"
    assert got[4] is None and got[5] is None and got[6] is None and got[7] is None
    for i, v in enumerate(values):
        assert got[i] == brute.utc_text(v)
