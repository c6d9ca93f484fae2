"""The editable sentiment lexicon: cleaning and shipping it to the scorer."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def normalize_term(term: Column) -> Column:
    """Trim white space, lower-case, strip one leading and one trailing ':'."""
    t = F.lower(F.trim(term, F.lit(" \t\n\r\f\u000b")))
    t = F.when(t.startswith(":"), F.substring(t, 2, 1 << 30)).otherwise(t)
    return F.when(t.endswith(":"), F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)


def normalized_lexicon(lexicon: DataFrame) -> DataFrame:
    """One valence per normalized term.

    The row with the latest ``updated_at`` wins; among tied rows the lowest
    non-null valence wins; a winning null valence retires the term. Rows whose
    term normalizes to the empty string are dropped.
    """
    cleaned = lexicon.select(normalize_term(F.col("term")).alias("term"), "valence", "updated_at") \
        .where(F.col("term") != "")
    # min over a struct orders by the later updated_at first, then the lowest
    # non-null valence (nulls last), all as one partial aggregate.
    winner = cleaned.groupBy("term").agg(
        F.min(F.struct(
            (-F.unix_micros(F.col("updated_at"))).alias("recency"),
            F.col("valence").isNull().alias("retired"),
            F.col("valence").alias("valence"),
        )).alias("w")
    )
    return winner.where(~F.col("w.retired")).select("term", F.col("w.valence").cast("int").alias("valence"))


def lexicon_map(lexicon: DataFrame) -> Column:
    """The normalized lexicon as one literal, an array of small hash buckets (``array<map<string,int>>``).

    A lexicon is a vocabulary that people edit, so it fits in every task; it
    does not grow with the messages. Looking up a token costs the same however
    many terms there are, see :func:`moodwire.functions.sentiment.valence`.
    """
    terms = normalized_lexicon(lexicon).select("term", "valence", F.xxhash64("term").alias("hash")).collect()
    buckets: list[dict[str, int]] = [{} for _ in range(len(terms) // 8 + 1)]
    for r in terms:
        buckets[r["hash"] % len(buckets)][r["term"]] = r["valence"]
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")
