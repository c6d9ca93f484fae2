"""Quality rules that compare a document's make-up with that of its language.

Two histograms describe a document: its characters by class, and its share of
some of the most common words of its language. A language's reference is the mean
histogram of all its distinct texts, so that many copies of one text don't pull it
towards themselves. A document whose Jensen-Shannon distance (0 to 1) from a
reference is too large reads unlike the language: shouting, tables, symbol noise,
word salad. Short documents have unsteady histograms, so each comparison
needs a least number of words. Basic rules come first: a document needs enough
words, and mostly words outside repeated phrases.

Everything is built-in column functions. References are a few numbers for each
listed language; documents in other languages, or in none, face only the basic rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Some of the most common words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "as", "with", "be"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
}
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
_BREAK = r"[\x20\x09-\x0D]+"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where lambdas inside refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, _BREAK), "")


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice.

    Windows that share 34 bits of their hash are found by sorting plain numbers,
    which hold the place in their low bits; only these few are compared in full.
    """
    low = 30

    def hashed(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(width)])

    def twins(found: Column, key: Callable[[Column], Column]) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return F.coalesce(key(F.get(found, i + 1)) == key(x), F.lit(False)) | F.coalesce(
                key(F.get(found, i - 1)) == key(x), F.lit(False))
        return F.filter(found, twin)

    def covered(places: Column) -> Column:  # sorted starts of repeated windows
        gaps = F.transform(places, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1) - p, F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def exact(likely: Column) -> Column:
        full = F.transform(likely, lambda x: bound(
            x.bitwiseAND(F.lit((1 << low) - 1)).cast("int"), lambda i: F.struct(hashed(i).alias("hash"), i.alias("at"))))
        return bound(F.sort_array(full), lambda f: bound(
            F.sort_array(F.transform(twins(f, lambda w: w["hash"]), lambda w: w["at"])), covered))

    numbers = F.transform(words, lambda _, i: F.shiftleft(F.shiftright(hashed(i), low), low).bitwiseOR(i.cast("long")))
    numbers = F.slice(numbers, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return bound(F.sort_array(numbers), lambda n: bound(
        twins(n, lambda x: F.shiftright(x, low)), lambda likely: F.when(F.size(likely) == 0, 0).otherwise(exact(likely))))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bound(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                 lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def marks_of(text: Column) -> Column:
    """The text without its small letters and white space, which leaves little to count."""
    return F.regexp_replace(text, r"[\p{Ll}\s]+", "")


def character_counts(marks: Column, word_chars: Column) -> Column:
    """Capitals, digits, sentence marks, other marks and the rest (mostly small letters) among the words' characters."""
    counts = [F.regexp_count(marks, F.lit(p)) for p in (r"\p{Lu}", r"\p{N}", r"[.,]", r"[^\p{L}\p{M}\p{N}\s.,]")]
    return F.array(*[c.cast("double") for c in counts],
                   F.greatest(word_chars - counts[0] - counts[1] - counts[2] - counts[3], F.lit(0)).cast("double"))


def common_word_counts(words: Column, lang: Column) -> Column:
    """Occurrences of each common word of ``lang``, and of all other words; null for an unlisted language."""
    listed = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    known = F.filter(F.transform(words, F.lower), lambda w: w.isin(sorted({w for v in COMMON_WORDS.values() for w in v})))
    spaced = F.concat(F.lit(" "), F.array_join(known, "  "), F.lit(" "))

    def counts(joined: Column) -> Column:
        return F.transform(F.try_element_at(listed, F.coalesce(lang, F.lit(""))), lambda w: (
            F.length(joined) - F.length(F.replace(joined, F.concat(F.lit(" "), w, F.lit(" "))))) / (F.length(w) + 2))

    return bound(bound(spaced, counts), lambda c: F.concat(c, F.array(
        F.size(words) - F.aggregate(c, F.lit(0.0), lambda a, x: a + x))))


def shares(counts: Column) -> Column:
    return bound(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x),
                 lambda total: F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of shares: the root of their Jensen-Shannon divergence in bits."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0),
                                         lambda total, x: total + x) / 2, F.lit(0.0)))


@dataclass
class References:
    """Mean histograms by language."""

    characters: dict[str, list[float]]
    words: dict[str, list[float]]


def _columns(text_col: str) -> tuple[Column, Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return text, words_of(text)


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> References:
    """The mean histograms of all distinct texts of each listed language with enough words."""
    text, words = _columns(text_col)
    lang = F.col(lang_col)
    found = bound(words, lambda w: F.when(F.size(w) >= LEAST_WORDS, F.concat(
        bound(marks_of(text), lambda m: shares(character_counts(m, F.length(F.array_join(w, ""))))),
        shares(common_word_counts(w, lang)))))
    distinct = docs.where(lang.isin(list(COMMON_WORDS))) \
        .select(lang.alias("language"), F.xxhash64(text).alias("print"), F.explode_outer(F.array(found)).alias("shares")) \
        .groupBy("language", "print").agg(F.first("shares").alias("shares"))
    rows = distinct.select("language", F.posexplode("shares").alias("at", "share")) \
        .groupBy("language", "at").agg(F.avg("share").alias("share")).collect()
    means: dict[str, dict[int, float]] = {}
    for r in rows:
        means.setdefault(r.language, {})[r.at] = r.share
    ordered = {lang: [m[i] for i in range(len(m))] for lang, m in means.items()}
    return References({k: v[:5] for k, v in ordered.items()}, {k: v[5:] for k, v in ordered.items()})


def _reference(by_lang: dict[str, list[float]], lang: Column) -> Column:
    if not by_lang:
        return F.lit(None).cast("array<double>")
    table = F.create_map(*[x for k, v in by_lang.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    return F.try_element_at(table, F.coalesce(lang, F.lit("")))


def judge(docs: DataFrame, references: References, text_col: str = "text", lang_col: str = "lang",
          most_character_distance: float = 0.3, most_word_distance: float = 0.245, least_words: int = 100) -> DataFrame:
    """``docs`` with the struct ``quality``: counts, distances (null where not compared), ``base_failed`` and ``kept``.

    ``least_words`` guards the comparison of common words. A null text has no words, and fails.
    """
    text, words = _columns(text_col)
    lang = F.col(lang_col)

    def measured(w: Column) -> Column:
        return bound(F.struct(F.length(F.array_join(w, "")).alias("chars"), marks_of(text).alias("marks")),
                     lambda c: counted(w, c["chars"], c["marks"]))

    def counted(w: Column, chars: Column, marks: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
            F.regexp_count(marks, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"), repeated_words(w).cast("long").alias("n_repeat_words"),
            F.when(F.size(w) >= LEAST_WORDS, jensen_shannon(
                shares(character_counts(marks, chars)), _reference(references.characters, lang))).alias("character_distance"),
            F.when(F.size(w) >= least_words, jensen_shannon(
                shares(common_word_counts(w, lang)), _reference(references.words, lang))).alias("word_distance"))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
        near = (F.coalesce(m["character_distance"], F.lit(0.0)) <= most_character_distance) & (
            F.coalesce(m["word_distance"], F.lit(0.0)) <= most_word_distance)
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance")
        return F.struct(*[m[n].alias(n) for n in names], failed.alias("base_failed"), (~failed & near).alias("kept"))

    return docs.withColumn("quality", bound(bound(words, measured), judged))
