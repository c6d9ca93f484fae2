"""A lexicon learned from the hosted sentiment service's answers.

The lexicon scorer maps a text's summed valence V to the score V / sqrt(V*V + 15). Turned round, a score
gives the sum that a text's valences should have, so valences are the weights of a linear regression
on token counts. They are rounded to whole numbers, which keeps the lexicon readable.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.sentiment import tokens
from moodwire.operators.score import LexiconScorer

#: Scores beyond this are as good as 1: their sums would grow without bound.
STRONGEST = 0.95


def valence_sum(score: Column) -> Column:
    """The summed valence for which the lexicon scorer gives ``score``."""
    s = F.greatest(F.lit(-STRONGEST), F.least(F.lit(STRONGEST), score))
    return s * F.sqrt(F.lit(15.0) / (F.lit(1.0) - s * s))


def learn_lexicon(examples: DataFrame, max_terms: int = 1 << 14, min_texts: int = 3, reg: float = 0.001) -> DataFrame:
    """``(term, valence)`` learned from rows with ``text`` and ``score``; valences are whole, from -3 to 3, never 0.

    The ``max_terms`` most frequent tokens that at least ``min_texts`` texts hold are considered. That bounds
    the model, which is kept on one machine, and the lexicon; the counts and the fit cover all examples.
    No examples give an empty lexicon.
    """
    spark, schema = examples.sparkSession, "term string, valence int"
    counted = examples.select(tokens(F.col("text")).alias("tokens"), valence_sum(F.col("score")).alias("label")) \
        .where(F.col("tokens").isNotNull() & F.col("label").isNotNull())
    held = F.explode_outer(F.array_distinct("tokens")).alias("term")
    if not counted.select(held).groupBy("term").count().where(F.col("term").isNotNull() & (F.col("count") >= min_texts)).head(1):
        return spark.createDataFrame([], schema)
    words = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=max_terms, minDF=min_texts).fit(counted)
    model = LinearRegression(fitIntercept=False, regParam=reg, standardization=False, solver="l-bfgs", maxIter=100) \
        .fit(words.transform(counted).select("features", "label"))
    weights = zip(words.vocabulary, model.coefficients.toArray().tolist(), strict=True)
    rounded = [(term, max(-3, min(3, round(weight)))) for term, weight in weights]
    return spark.createDataFrame([r for r in rounded if r[1]], schema)


def dated_lexicon(learned: DataFrame) -> DataFrame:
    """A learned lexicon in the form of an edited one, with the present as the time of its last edit."""
    return learned.select("term", "valence", F.current_timestamp().alias("updated_at"))


def lexicon_error(lexicon: DataFrame, examples: DataFrame) -> DataFrame:
    """How far the scores of ``lexicon`` (with ``updated_at``) are from the examples' own.

    One row: the number of texts, the mean absolute difference, and the difference if the median score
    were given to every text.
    """
    middle = examples.agg(F.percentile_approx("score", 0.5)).first()[0]
    scored = examples.withColumnRenamed("score", "wanted").transform(LexiconScorer(lexicon))
    return scored.agg(
        F.count(F.lit(1)).alias("texts"), F.avg(F.abs(F.col("score") - F.col("wanted"))).alias("difference"),
        F.avg(F.abs(F.lit(middle) - F.col("wanted"))).alias("median_difference"))
