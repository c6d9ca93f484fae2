"""Saved answers of a hosted sentiment service, and a model that learns to score as it does.

The model is a linear regression over the lexicon features of a text and the
hashed counts of its words, fitted and applied by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.documents import whole_json
from moodwire.functions.sentiment import tokens
from moodwire.operators.classifier import FEATURES, text_features
from moodwire.operators.frames import where_computed
from moodwire.operators.score import LexiconScorer

ANSWER = "documentSentiment struct<magnitude: double, score: double>"


def latest_answers(responses: DataFrame) -> DataFrame:
    """The newest successful answer for each text: ``(text_sha256, score, magnitude)``."""
    answers = responses.withColumn("a", F.from_json(whole_json(F.col("body")), ANSWER)["documentSentiment"])
    newest = F.max(F.struct("requested_at", "response_id", "a")).alias("n")
    return where_computed(answers, F.col("a.score").isNotNull()).groupBy("text_sha256").agg(newest) \
        .select("text_sha256", "n.a.score", "n.a.magnitude")


def hosted_sentiment(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """``messages`` whose text has a successful answer, with its score and magnitude."""
    hashed = messages.withColumn("text_sha256", F.sha2("text", 256))
    return hashed.join(latest_answers(responses), "text_sha256").drop("text_sha256")


def _features(texts: DataFrame, scorer: LexiconScorer) -> DataFrame:
    return text_features(texts, scorer).withColumn("words", F.coalesce(tokens(F.col("text")), F.array().cast("array<string>")))


def fit_hosted_model(examples: DataFrame, scorer: LexiconScorer, words: int = 1 << 12, reg: float = 0.02) -> PipelineModel:
    """Fit on rows with ``text`` and the service's ``score``."""
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=words),
        VectorAssembler(inputCols=[*FEATURES, "word_counts"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="score", predictionCol="raw", regParam=reg),
    ]).fit(_features(examples, scorer))


def predict_hosted(model: PipelineModel, texts: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Add ``predicted``, a score in [-1, 1]."""
    scored = model.transform(_features(texts, scorer))
    return scored.select(*texts.columns, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "raw")).alias("predicted"))
