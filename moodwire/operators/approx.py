"""Heavy-hitter tokens in one pass with bounded memory (mergeable Misra-Gries summaries).

Each task folds its tokens, one Arrow batch at a time, into a summary of at
most ``k`` counters: the batch's counts are added, and if more than ``k``
tokens remain, the (k+1)-th largest count is subtracted from all counters and
non-positive ones are dropped. Summaries of all tasks are merged the same way
(Agarwal et al., "Mergeable Summaries", PODS 2012). Every estimate undercounts
the true count by at most N / (k + 1), where N is the number of tokens.

With the default ``k = 4000`` the error is below 0.00025 N, so reporting
tokens whose estimate reaches 0.00075 N returns every token above 0.001 N and
none below 0.0005 N, each within 0.0005 N of its true count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.config import cut_lineage

SUMMARY_SCHEMA = "token string, count long, tokens long"


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarize(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            tokens = batch["token"]
            total += len(tokens)
            summary = _shrink(summary.add(tokens.value_counts(), fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"token": summary.index.astype(object), "count": summary.values.astype("int64"),
                            "tokens": 0})
        yield pd.concat([out, pd.DataFrame({"token": [None], "count": [0], "tokens": [total]})],
                        ignore_index=True)

    return summarize


def heavy_hitters(tokens: DataFrame, k: int = 4000, report_share: float = 0.00075) -> DataFrame:
    """``(token, estimated_count)`` of tokens whose estimate reaches ``report_share`` of all tokens.

    ``tokens`` has one row per token occurrence in a ``token`` column.
    """
    summaries = tokens.select("token").mapInPandas(_summarize(k), SUMMARY_SCHEMA)
    merged = summaries.groupBy("token").agg(F.sum("count").alias("count"), F.sum("tokens").alias("tokens"))
    # The merged summaries (at most k rows per task) are read three times below:
    # materialize them once so the token pass runs exactly once.
    merged = cut_lineage(merged)
    total = merged.where(F.col("token").isNull()).select("tokens").first()
    n = int(total["tokens"]) if total and total["tokens"] is not None else 0
    counted = merged.where(F.col("token").isNotNull())
    cut_row = counted.orderBy(F.col("count").desc()).offset(k).limit(1).select("count").first()
    cut = int(cut_row["count"]) if cut_row else 0
    result = counted.select("token", (F.col("count") - F.lit(cut)).alias("estimated_count")) \
        .where(F.col("estimated_count") >= F.lit(report_share * n)) \
        .where(F.col("estimated_count") > 0)
    return result.select("token", F.col("estimated_count").cast("long"))
