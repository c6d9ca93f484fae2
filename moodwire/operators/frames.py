"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a condition over expensive computed columns, computing them once.

    The optimizer pushes an ordinary filter below the projection that computes
    its columns by substituting the expressions, so a parse or a score would
    be evaluated once for the filter and again for the output (and the copy
    may land below a repartition). A filter on a generator's output cannot be
    pushed below the generator, which keeps the computation in one place.
    """
    flag = F.explode_outer(F.when(condition, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", flag).where(F.col("_keep")).drop("_keep")
