"""Jobs around sentiment models: fitting on human ratings, scoring with fitted or custom models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import cut_lineage, new_work_dir
from moodwire.operators import classifier as C
from moodwire.operators import hosted, learned_lexicon
from moodwire.operators.backfill import unanswered_texts
from moodwire.operators.lexicon import normalized_lexicon
from moodwire.operators.score import PandasModelScorer
from moodwire.plans.messages import lexicon_scorer, parse_archive_files, parse_stream_payloads
from moodwire.sources.tables import read_table


def _rated(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "message_ratings").where(F.col("label").isNotNull())


def fit_sentiment_classifier(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the classifier on 80% of the rated texts, save it, and predict the held-out 20%."""
    scorer = lexicon_scorer(spark, base_dir)
    train, test = C.split_by_text(_rated(spark, base_dir))
    model = C.fit_classifier(train, scorer)
    C.save(model, model_dir or new_work_dir(spark, "sentiment-classifier"))
    return C.predict(model, test, scorer).select("rating_id", "label", "predicted")


def score_with_fitted_classifier(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score streamed messages with a classifier fitted on the ratings (and saved for reuse).

    For the loads themselves, wrap the saved model in
    :class:`moodwire.operators.classifier.ClassifierScorer` and pass it as the scorer.
    """
    scorer = lexicon_scorer(spark, base_dir)
    path = model_dir or new_work_dir(spark, "sentiment-classifier")
    C.save(C.fit_classifier(_rated(spark, base_dir), scorer), path)
    messages = parse_stream_payloads(spark, base_dir).where(F.col("text").isNotNull())
    return C.predict(C.load(path), messages, scorer).select(
        "message_id", "position", "text", "predicted", "score", "magnitude")


def hosted_model_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hosted service's saved score and magnitude of every streamed message that has an answer."""
    messages = parse_stream_payloads(spark, base_dir).select("message_id", "position", "text")
    return hosted.hosted_sentiment(messages, read_table(spark, base_dir, "sentiment_responses"))


def hosted_request_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each text of the stream and the archive files that the hosted service still has to score, once."""
    texts = parse_stream_payloads(spark, base_dir).select("text") \
        .unionByName(parse_archive_files(spark, base_dir).select("text"))
    return unanswered_texts(texts, read_table(spark, base_dir, "sentiment_responses"))


def distill_hosted_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn to score as the hosted service does from 80% of its texts, save the model, and score the other 20%."""
    scorer = lexicon_scorer(spark, base_dir)
    examples = cut_lineage(hosted_model_sentiment(spark, base_dir).select("text", "score").distinct())
    train, test = C.split_by_text(examples)
    model = hosted.fit_hosted_model(train, scorer)
    C.save(model, model_dir or new_work_dir(spark, "hosted-model"))
    return hosted.predict_hosted(model, test, scorer)


def learn_sentiment_lexicon(spark: SparkSession, base_dir: str, lexicon_dir: str | None = None,
                            report_dir: str | None = None) -> DataFrame:
    """Learn a lexicon from the hosted service's answers alone, and save it in the form that the scoring jobs read.

    Texts whose hash starts with 0, 1 or 2 are held out; ``report_dir`` gets the difference from the service's
    scores on them.
    """
    examples = cut_lineage(hosted_model_sentiment(spark, base_dir).where(F.col("magnitude").isNotNull())
                           .select("text", "score").distinct())
    held_out = F.substring(F.sha2("text", 256), 1, 1).isin("0", "1", "2")
    learned = learned_lexicon.learn_lexicon(examples.where(~held_out))
    saved = lexicon_dir or new_work_dir(spark, "learned-lexicon")
    learned_lexicon.dated_lexicon(learned).write.mode("overwrite").parquet(saved)
    learned_lexicon.lexicon_error(spark.read.parquet(saved), examples.where(held_out)) \
        .write.mode("overwrite").parquet(report_dir or new_work_dir(spark, "lexicon-report"))
    return spark.read.parquet(saved).select("term", "valence")


def scorer_rating_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion table of human labels against the sign of the lexicon score."""
    scored = lexicon_scorer(spark, base_dir)(_rated(spark, base_dir), "text")
    return scored.groupBy("label", F.signum("score").cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("text").alias("texts"))


def dictionary_model_scorer(spark: SparkSession, base_dir: str) -> PandasModelScorer:
    """A caller-style model plugged in through the pandas hook: a plain word-valence dictionary.

    It shows the interface of a custom model (texts in, score and magnitude
    out, one model load per task) with a model built from the saved lexicon.
    """
    import math
    import re

    rows = normalized_lexicon(read_table(spark, base_dir, "lexicon")).collect()
    table = {r["term"]: r["valence"] for r in rows}
    markup, breaks = re.compile(r"<[^>]*>"), re.compile(r"[.!?\n]+")
    word = re.compile(r"(?:[^\W\d]|')+")

    def load():
        return table

    def q(v):
        x = 1000.0 * v / math.sqrt(v * v + 15.0)
        return math.floor(abs(x) + 0.5) * (1 if x >= 0 else -1)

    def predict(model, texts: pd.Series) -> pd.DataFrame:
        scores, magnitudes = [], []
        for text in texts:
            if text is None:
                scores.append(None)
                magnitudes.append(None)
                continue
            clean = markup.sub("", text).replace("’", "'").lower()
            vs = [sum(model.get(w, 0) for w in word.findall(s)) for s in breaks.split(clean)]
            scores.append(q(sum(vs)) / 1000.0)
            magnitudes.append(sum(abs(q(v)) for v in vs) / 1000.0)
        return pd.DataFrame({"score": scores, "magnitude": magnitudes})

    return PandasModelScorer(load, predict)


def score_with_custom_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score streamed messages with a caller-supplied model through the pandas UDF hook."""
    messages = parse_stream_payloads(spark, base_dir).where(F.col("text").isNotNull())
    scored = dictionary_model_scorer(spark, base_dir)(messages, "text")
    return scored.select("message_id", "position", "text", "score", "magnitude")
