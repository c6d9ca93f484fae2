"""A three-class sentiment classifier fitted on human ratings with Spark ML.

The model sees only the message text. From it, the lexicon yields four
features: the lexicon score and magnitude, and the counts of positive and
negative terms. A multinomial logistic regression, fitted on human labels,
calibrates them into the classes negative / neutral / positive. On the
ratings at hand this beats bag-of-words models, which overfit the small
labelled sample. Feature extraction is a projection and training is
distributed Spark ML; the fitted pipeline is saved for the scoring jobs.

Ratings are split by a hash of the text, so all ratings of one text land on
the same side of the split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.sentiment import tokens, valence
from moodwire.operators.score import LexiconScorer

FEATURES = ["lexicon_score", "lexicon_magnitude", "positive_terms", "negative_terms"]


def split_by_text(ratings: DataFrame, test_percent: int = 20, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(train, test) split by a seeded hash of the text."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("text")), F.lit(100))
    return ratings.where(bucket >= test_percent), ratings.where(bucket < test_percent)


def text_features(df: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Add the lexicon features of ``text`` (null text counts as empty)."""
    lex = scorer.map_column()
    text = F.coalesce(F.col("text"), F.lit(""))
    valences = F.transform(tokens(text), lambda t: F.coalesce(valence(lex, t), F.lit(0)))
    # What a generator gives is computed once, however many features read it.
    once = F.explode_outer(F.array(F.struct(scorer.sentiment(text).alias("sentiment"), valences.alias("valences"))))
    return (df.select("*", once.alias("_lexicon"))
              .withColumn("lexicon_score", F.col("_lexicon.sentiment.score"))
              .withColumn("lexicon_magnitude", F.col("_lexicon.sentiment.magnitude"))
              .withColumn("positive_terms", F.size(F.filter("_lexicon.valences", lambda v: v > 0)).cast("double"))
              .withColumn("negative_terms", F.size(F.filter("_lexicon.valences", lambda v: v < 0)).cast("double"))
              .drop("_lexicon"))


def fit_classifier(train: DataFrame, scorer: LexiconScorer, reg: float = 0.01) -> PipelineModel:
    """Fit on rows with ``text`` and ``label`` in {-1, 0, 1}."""
    data = text_features(train, scorer).withColumn("class", (F.col("label") + 1).cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="class", family="multinomial",
                           maxIter=300, regParam=reg),
    ])
    return pipeline.fit(data)


def predict(model: PipelineModel, df: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Add ``predicted`` in {-1, 0, 1} and a score/magnitude pair from the class probabilities.

    ``score`` = P(positive) - P(negative) lies in [-1, 1]; ``magnitude`` =
    P(positive) + P(negative) is the probability of any feeling at all.
    """
    out = model.transform(text_features(df, scorer))
    p = vector_to_array(F.col("probability"))
    return out.withColumn("predicted", (F.col("prediction") - 1).cast("int")) \
        .withColumn("score", p[2] - p[0]).withColumn("magnitude", p[2] + p[0]) \
        .drop(*FEATURES, "features", "rawPrediction", "probability", "prediction")


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


class ClassifierScorer:
    """A scorer backed by a fitted classifier, for the batch and streaming loads.

    ``score`` is P(positive) - P(negative) and ``magnitude`` P(positive) +
    P(negative). Its features come from the lexicon scorer it is given.
    """

    def __init__(self, model: PipelineModel, lexicon_scorer: LexiconScorer):
        self.model = model
        self.lexicon_scorer = lexicon_scorer

    def map_column(self):
        return self.lexicon_scorer.map_column()

    def __call__(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        source = df if text_col == "text" else df.withColumn("text", F.col(text_col))
        scored = predict(self.model, source, self.lexicon_scorer).drop("predicted")
        return scored if text_col == "text" else scored.drop("text")
