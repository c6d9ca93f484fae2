"""Lexicon sentiment scoring as built-in Spark expressions.

A reduced lexicon-and-rules scorer in the spirit of Hutto and Gilbert's VADER
(ICWSM 2014), chosen so that every engine computes identical numbers:

1. Remove every span from ``<`` to the next ``>`` (mentions, links), replace
   the curly apostrophe by ``'`` and lower-case.
2. Split into sentences at runs of ``.``, ``!``, ``?`` or newline; tokens are
   maximal runs of Unicode letters, ``_`` or ``'`` (so ``:smile:`` yields the
   token ``smile``).
3. A token's valence is its lexicon valence, else 0; a sentence's ``v`` is the
   sum of its token valences.
4. ``q(v) = round(1000 * v / sqrt(v*v + 15))`` rounded half away from zero.
5. ``score = q(V) / 1000`` with ``V`` the sum over the whole text and
   ``magnitude = sum(|q(v)|) / 1000`` over sentences.

Mixed text thus gets a score near zero and a high magnitude. The lexicon is a
column of hash buckets (see :mod:`moodwire.operators.lexicon`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP_SPAN = r"<[^>]*>"
SENTENCE_BREAK = r"[.!?\n]+"
TOKEN = r"[\p{L}_']+"
CURLY_APOSTROPHE = "’"


def normalized_text(text: Column) -> Column:
    """Text with markup spans removed, apostrophes straightened, lower-cased."""
    return F.lower(F.replace(F.regexp_replace(text, MARKUP_SPAN, ""), F.lit(CURLY_APOSTROPHE), F.lit("'")))


def sentences(text: Column) -> Column:
    return F.split(normalized_text(text), SENTENCE_BREAK)


def tokens(text: Column) -> Column:
    """All tokens of a text, in order (markup removed, lower-cased)."""
    return F.regexp_extract_all(normalized_text(text), F.lit(TOKEN), 0)


def valence(lexicon: Column, token: Column) -> Column:
    """A token's valence, null for one that the lexicon lacks."""
    return F.element_at(F.get(lexicon, F.pmod(F.xxhash64(token), F.size(lexicon)).cast("int")), token)


def _q(v: Column) -> Column:
    return F.round(F.lit(1000.0) * v / F.sqrt(v * v + F.lit(15.0)), 0)


# Sentence breaks become this marker token, so one pass over one token array
# sees both the tokens and the sentence borders. The character is neither a
# letter nor a break, so any occurrence in the text is blanked out first.
_BREAK_MARK = "\u0001"


def lexicon_sentiment(text: Column, lexicon: Column) -> Column:
    """``struct<score: double, magnitude: double>`` of ``text``; null for null text.

    A single ``aggregate`` walks the tokens once, carrying the text's total
    valence, the current sentence's valence and the magnitude so far.
    """
    clean = normalized_text(F.replace(text, F.lit(_BREAK_MARK), F.lit(" ")))
    marked = F.regexp_replace(clean, SENTENCE_BREAK, f" {_BREAK_MARK} ")
    items = F.regexp_extract_all(marked, F.lit(f"{TOKEN}|{_BREAK_MARK}"), 0)
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("total"), zero.alias("current"), F.lit(0.0).alias("magnitude"))

    def step(acc: Column, item: Column) -> Column:
        value = F.coalesce(valence(lexicon, item), F.lit(0)).cast("long")
        sentence_end = F.struct(acc["total"].alias("total"), zero.alias("current"),
                                (acc["magnitude"] + F.abs(_q(acc["current"]))).alias("magnitude"))
        token = F.struct((acc["total"] + value).alias("total"), (acc["current"] + value).alias("current"),
                         acc["magnitude"].alias("magnitude"))
        return F.when(item == F.lit(_BREAK_MARK), sentence_end).otherwise(token)

    def finish(acc: Column) -> Column:
        return F.struct((_q(acc["total"]) / F.lit(1000.0)).alias("score"),
                        ((acc["magnitude"] + F.abs(_q(acc["current"]))) / F.lit(1000.0)).alias("magnitude"))

    return F.when(text.isNotNull(), F.aggregate(items, start, step, finish))
