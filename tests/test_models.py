"""Approximate, similarity and model operators against exact or brute-force answers."""

import collections
import itertools
import os
import random

import brute
from pyspark.sql import functions as F

from moodwire.operators import classifier as C
from moodwire.operators.approx import heavy_hitters
from moodwire.operators.score import LexiconScorer
from moodwire.operators.similarity import near_duplicate_clusters
from moodwire.plans import messages, model_reports


def test_heavy_hitter_bounds_with_small_summary(spark):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(1.1))}" for _ in range(40_000)]
    df = spark.createDataFrame([(w,) for w in words], "token string").repartition(4)
    k = 200
    got = {r.token: r.estimated_count for r in heavy_hitters(df, k=k, report_share=0.006).collect()}
    exact = collections.Counter(words)
    n = len(words)
    for token, est in got.items():
        assert exact[token] - n / (k + 1) <= est <= exact[token]
    assert {t for t, c in exact.items() if c > 0.006 * n + n / (k + 1)} <= set(got)
    assert not {t for t, c in exact.items() if c < 0.006 * n} & set(got)


def _brute_clusters(texts, threshold=0.8, min_tokens=8):
    sets = {}
    for t in set(texts):
        tok = brute.tokens(t)
        if len(tok) >= min_tokens:
            sets[t] = frozenset(" ".join(tok[i:i + 3]) for i in range(len(tok) - 2))
    parent = {t: t for t in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(sets, 2):
        inter = len(sets[a] & sets[b])
        if inter * 5 >= 4 * len(sets[a] | sets[b]):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for t in sets:
        groups[find(t)].append(t)
    return {(t, min(g), len(g)) for g in groups.values() if len(g) >= 2 for t in g}


def test_near_duplicate_clusters_match_all_pairs(spark):
    # Announcement-like texts made up for the test.
    base = "the deploy of the billing service finished and all checks passed today"
    words = base.split()
    texts = [base, base.upper() + "!", base + " again", " ".join(words[:-1]) + " tomorrow",
             " ".join(words[1:]) + " later on", "short text here", "totally different words that share nothing at all",
             "totally different words that share nothing at all ok", base.replace("billing", "search"), None]
    texts += [" ".join(random.Random(i).sample(words, len(words))) for i in range(5)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {(r.text, r.cluster_id, r.size) for r in near_duplicate_clusters(df).collect()}
    assert got == _brute_clusters([t for t in texts if t is not None])
    assert any(size >= 3 for _, _, size in got)


def test_near_duplicate_clusters_of_large_prefix_groups(spark):
    # Notices made up for the test: all share phrases, only those of one kind are near-copies.
    rng = random.Random(5)
    texts = [f"nightly backup of the data store number {n} is done " + " ".join(
        rng.choice(["red", "blue", "green"]) for _ in range(3)) for n in range(12)]
    texts += [f"{kind} job finished at the usual time with all of its many steps in good order on host {n}"
              for kind in ("import", "export") for n in range(25)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {(r.text, r.cluster_id, r.size) for r in near_duplicate_clusters(df, paired=3, tile_shingles=60).collect()}
    assert got == _brute_clusters(texts) and got


def test_near_duplicate_clusters_of_long_texts_stay_small(spark):
    # Long random texts made up for the test, each with a near-copy.
    words = ["".join(w) for w in itertools.product("abcdefgh", repeat=4)]
    texts = [" ".join(random.Random(i).choices(words, k=9000)) for i in range(12)]
    df = spark.createDataFrame([(t + end,) for t in texts for end in ("", " once more")], "text string")
    got = {(r.text, r.cluster_id, r.size) for r in near_duplicate_clusters(df).collect()}
    assert got == {(t + end, t, 2) for t in texts for end in ("", " once more")}


def test_custom_model_equals_builtin_scorer(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    custom = collections.Counter(map(tuple, model_reports.score_with_custom_model(spark, sf).collect()))
    builtin = collections.Counter(map(tuple, messages.score_sentiment(spark, sf).collect()))
    assert custom == builtin and sum(custom.values()) > 0


def test_lexicon_features_are_computed_once(spark):
    lexicon = spark.createDataFrame([("good", 2, None), ("bad", -3, None)], "term string, valence int, updated_at timestamp")
    texts = spark.range(3).select(F.when(F.col("id") == 0, "Good good. bad").when(F.col("id") == 1, "").alias("text"))
    found = C.text_features(texts, LexiconScorer(lexicon))
    assert [tuple(r)[3:] for r in found.collect()] == [(2, 1), (0, 0), (0, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 2  # one for the score, one for the counted terms


def test_classifier_beats_majority_on_held_out_texts(spark, data_root, work_dir):
    sf = os.path.join(data_root, "sf0.01")
    out = model_reports.fit_sentiment_classifier(spark, sf, model_dir=os.path.join(work_dir, "model"))
    rows = out.collect()
    accuracy = sum(r.label == r.predicted for r in rows) / len(rows)
    majority = max(collections.Counter(r.label for r in rows).values()) / len(rows)
    assert accuracy >= 0.6 and accuracy > majority
    ratings = spark.read.parquet(f"{sf}/message_ratings.parquet").where("label is not null")
    train, test = C.split_by_text(ratings)
    assert train.join(test, "text").count() == 0
    loaded = C.load(os.path.join(work_dir, "model"))
    scored = C.predict(loaded, test, messages.lexicon_scorer(spark, sf))
    assert scored.where((F.col("score") < -1) | (F.col("score") > 1) | (F.col("magnitude") < 0)).count() == 0


def test_sampled_mean_interval_covers_exact_mean(spark):
    from moodwire.operators.results import sampled_channel_sentiment

    rows = spark.range(1_200_000).select(
        F.format_string("2026-01-01 00:%02d:%02d", (F.col("id") / 60 % 60).cast("int"),
                        (F.col("id") % 60).cast("int")).alias("timestamp"),
        F.concat(F.lit("c"), (F.col("id") % 30).cast("string")).alias("channel"),
        F.concat(F.lit("message "), F.col("id").cast("string")).alias("text"),
        F.sin(F.col("id") * 7.3).alias("score"),
        F.abs(F.cos(F.col("id"))).alias("magnitude"))
    exact = {r.channel: r.m for r in rows.groupBy("channel").agg(F.avg("score").alias("m")).collect()}
    sampled = sampled_channel_sentiment(rows).collect()
    assert len(sampled) == 30
    assert all(300 <= r.sampled <= 520 for r in sampled)
    covered = sum(r.ci_low <= exact[r.channel] <= r.ci_high for r in sampled)
    assert covered >= 27
    again = {r.channel: r.sampled for r in sampled_channel_sentiment(rows).collect()}
    assert again == {r.channel: r.sampled for r in sampled}


def test_near_duplicate_clusters_on_mutated_copies(spark):
    rng = random.Random(17)
    vocab = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(40)]
    templates = [[rng.choice(vocab) for _ in range(rng.randint(9, 16))] for _ in range(6)]
    texts = []
    for _ in range(160):
        words = list(rng.choice(templates))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(vocab)
        if rng.random() < 0.2:
            words.append(rng.choice(vocab))
        texts.append(" ".join(words) + rng.choice(["", ".", "!", " "]))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {(r.text, r.cluster_id, r.size) for r in near_duplicate_clusters(df).collect()}
    expected = _brute_clusters(texts)
    assert got == expected
    assert len({c for _, c, _ in expected}) >= 3


def test_lexicon_coverage_and_features_equal_plain_counts(spark, data_root):
    import brute

    from moodwire.operators.lexicon import normalized_lexicon
    from moodwire.operators.results import lexicon_coverage
    from moodwire.operators.score import LexiconScorer

    d = os.path.join(data_root, "odd")
    lexicon = spark.read.parquet(f"{d}/lexicon.parquet")
    table = {r.term: r.valence for r in normalized_lexicon(lexicon).collect()}
    rows = spark.read.parquet(f"{d}/sentiment_output.parquet")
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in rows.collect():
        words = brute.tokens(r.text)
        hits = sum(w in table for w in words)
        want[r.channel] = [a + b for a, b in zip(want[r.channel], (1, hits > 0, len(words), hits))]
    got = lexicon_coverage(rows, LexiconScorer(lexicon).map_column()).collect()
    assert {r.channel: [r.messages, r.covered, r.tokens, r.lexicon_tokens] for r in got} == dict(want)

    ratings = spark.read.parquet(f"{d}/message_ratings.parquet").select("rating_id", "text")
    ratings = ratings.unionByName(spark.createDataFrame([(-1, None)], "rating_id long, text string"))
    for r in C.text_features(ratings, LexiconScorer(lexicon)).collect():
        values = [table.get(w, 0) for w in brute.tokens(r.text or "")]
        assert (r.positive_terms, r.negative_terms) == (sum(v > 0 for v in values), sum(v < 0 for v in values))
        assert (r.lexicon_score, r.lexicon_magnitude) == brute.score(r.text or "", table)
