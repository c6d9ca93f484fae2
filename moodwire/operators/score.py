"""Scorers: anything that adds ``score`` and ``magnitude`` to message rows.

A scorer is a callable ``(DataFrame, text column name) -> DataFrame`` that
returns the input rows with two more columns, ``score`` (double, in [-1, 1])
and ``magnitude`` (double, at least 0). A null score means the message could
not be scored; the loads set such rows aside as rejects instead of failing.

* :class:`LexiconScorer` is the default: pure JVM expressions with the
  lexicon inlined as hash buckets, so scoring is a projection with no shuffle,
  for batches and streams and for a lexicon of any size.
* :class:`PandasModelScorer` plugs in a caller's own model through an
  Arrow-batched iterator pandas UDF; the model is loaded once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodwire.functions.sentiment import lexicon_sentiment
from moodwire.operators.lexicon import lexicon_map

SCORE_TYPE = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("magnitude", T.DoubleType()),
])


class LexiconScorer:
    """Score texts against a lexicon table with columns ``term, valence, updated_at``."""

    def __init__(self, lexicon: DataFrame):
        self.lexicon = lexicon
        self._map: Column | None = None

    def map_column(self) -> Column:
        if self._map is None:
            self._map = lexicon_map(self.lexicon)
        return self._map

    def sentiment(self, text: Column) -> Column:
        """The score struct as a column expression."""
        return lexicon_sentiment(text, self.map_column())

    def __call__(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        scored = df.withColumn("_sentiment", self.sentiment(F.col(text_col)))
        return scored.withColumn("score", F.col("_sentiment.score")) \
            .withColumn("magnitude", F.col("_sentiment.magnitude")).drop("_sentiment")


class PandasModelScorer:
    """Score with a caller's own model through an Arrow-batched pandas UDF.

    ``load`` builds the model once per task; ``predict(model, texts)`` takes a
    pandas Series of texts (None for null) and returns a pandas DataFrame with
    ``score`` and ``magnitude`` columns, NaN or None marking a failed row.
    """

    def __init__(self, load: Callable[[], object], predict: Callable[[object, pd.Series], pd.DataFrame]):
        self.load = load
        self.predict = predict

    def udf(self):
        load, predict = self.load, self.predict

        @F.pandas_udf(SCORE_TYPE)
        def model_sentiment(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = load()
            for texts in batches:
                out = predict(model, texts)
                yield pd.DataFrame({
                    "score": pd.to_numeric(out["score"], errors="coerce").astype("float64"),
                    "magnitude": pd.to_numeric(out["magnitude"], errors="coerce").astype("float64"),
                })

        return model_sentiment

    def __call__(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        scored = df.withColumn("_sentiment", self.udf()(F.col(text_col)))
        score = F.col("_sentiment.score")
        magnitude = F.col("_sentiment.magnitude")
        return scored.withColumn("score", F.when(~F.isnan(score), score)) \
            .withColumn("magnitude", F.when(~F.isnan(magnitude), magnitude)).drop("_sentiment")
