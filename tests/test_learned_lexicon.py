"""A lexicon learned from scores: recovers the one that made them, and comes close to the hosted service."""

import itertools
import os

import brute
from pyspark.sql import functions as F

from moodwire.operators.learned_lexicon import dated_lexicon, learn_lexicon, lexicon_error
from moodwire.plans.model_reports import learn_sentiment_lexicon

LEXICON = {"great": 3, "fine": 1, "poor": -2, "straße": -1}


def test_recovers_the_lexicon_behind_the_scores(spark):
    words = [*LEXICON, "the", "train"]
    texts = [" ".join(p) for n in (1, 2, 3) for p in itertools.product(words, repeat=n)]
    rows = [(t, brute.score(t, LEXICON)[0]) for t in texts] + [(None, None), ("", 0.0), ("rare", 1.0)]
    examples = spark.createDataFrame(rows, "text string, score double")
    learned = learn_lexicon(examples)
    assert dict(map(tuple, learned.collect())) == LEXICON
    error = lexicon_error(dated_lexicon(learned), examples.where(F.length("text") > 4)).first()
    assert error.difference < 1e-9 < error.median_difference


def test_no_examples_give_an_empty_lexicon(spark):
    for rows in ([], [("", 0.5)], [(None, None)]):
        assert learn_lexicon(spark.createDataFrame(rows, "text string, score double")).collect() == []


def test_close_to_the_service_on_texts_held_out(spark, data_root, work_dir):
    got = learn_sentiment_lexicon(spark, os.path.join(data_root, "sf0.01"), f"{work_dir}/lexicon", f"{work_dir}/report").collect()
    assert got and all(r.term == r.term.lower() and r.valence and abs(r.valence) <= 3 for r in got)
    report = spark.read.parquet(f"{work_dir}/report").first()
    assert report.difference <= 0.7 * report.median_difference
