"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into units, words of letters or single other characters. Two cut
points, which only the document's id decides, part its units into prefix, middle and
suffix. One match with counted, possessive quantifiers captures all three, however
long the text is, because a possessive group never backtracks.

Forms: ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; ``plain``
is the text as it was. Texts that are empty or hold one of the marks stay plain, so that
every output can be turned back into its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.quality import bound

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
_LAYOUT = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draws(key: Column) -> list[Column]:
    """Four numbers below 2^32 from a digest of ``key``."""
    digest = F.sha2(key.cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _rearranged(text: Column, units: Column, draws: Column, form: Column) -> Column:
    cuts = [draws[i] % (units + 1) for i in range(2)]
    first, second = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(rf"(?s)\A(%s{{%d}}+)(%s{{%d}}+)(.*+)\z", F.lit(_UNIT), first, F.lit(_UNIT), second - first)
    layout = F.when(form == "psm", _LAYOUT["psm"]).otherwise(_LAYOUT["spm"])
    return F.when(form == "plain", text).otherwise(F.regexp_replace(text, pattern, layout))


def parts(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of an output as a struct; null for a plain one."""
    def named(cut: Column) -> Column:
        psm = form == "psm"
        return F.struct(F.when(psm, cut[1]).otherwise(cut[2]).alias("prefix"), cut[3].alias("middle"),
                        F.when(psm, cut[2]).otherwise(cut[1]).alias("suffix"))
    return F.when(form != "plain", bound(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), named))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    return F.when(form == "plain", output).otherwise(
        bound(parts(output, form), lambda p: F.concat(p["prefix"], p["middle"], p["suffix"])))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", plain_percent: int = 10,
                   spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """``(id, n, form, output)``: each text's units, form and rearranged text, one row for each row of ``docs``.

    ``spm_percent`` is a share of the texts that don't stay plain. A null text counts
    as empty, a null id as an empty one. Rows with the same id and text get the same output.
    """
    text = F.col("text")
    plain = (text == "") | text.rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (F.col("draws")[2] % 100 >= 100 - plain_percent)
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("n", F.regexp_count("text", F.lit(_UNIT)).cast("long")) \
        .withColumn("draws", F.array(*_draws(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))))) \
        .withColumn("form", F.when(plain, "plain").when(F.col("draws")[3] % 100 < spm_percent, "spm").otherwise("psm")) \
        .select("id", "n", "form", _rearranged(text, F.col("n"), F.col("draws"), F.col("form")).alias("output"))
