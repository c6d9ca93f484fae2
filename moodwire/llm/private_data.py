"""Personal data in texts: fixed formats, and further identifiers by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed
formats with checks. Other identifiers, such as access tokens and account
numbers, have no single format. For these, three labelers vote on every word that
holds a digit, and may abstain: one knows the shapes of random identifiers, one
looks the word up in a gazetteer of known prefixes and harmless forms, one reads
the words before it. Expectation-maximisation estimates how far each labeler can
be trusted from how they agree over the whole corpus (Dawid and Skene, 1979), and
a logistic classifier learns its verdicts from votes, length and make-up.

All text work is built-in column functions. What is learned needs only the counts
of the possible combinations of votes and features, a few hundred numbers at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.quality import bound

KINDS = ("email", "ip", "card", "phone", "identifier")
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# The looks behind keep a failed run of characters from being tried again at each of them.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_WORD = r"(?<![A-Za-z0-9_+/=.@-])[A-Za-z_+/=.@-]*+[0-9][A-Za-z0-9_+/=.@-]*+"

#: Beginnings of common access tokens.
TOKEN_PREFIXES = ("AKIA", "ghp_", "gho_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ", "AIza")
#: Words that announce an identifier, and words that announce a harmless number.
CUES = ("token", "key", "secret", "password", "passwd", "auth", "bearer", "account", "iban", "ssn", "passport", "login")
HARMLESS = ("version", "page", "chapter", "section", "figure", "table", "copyright", "license", "since", "year")


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        d = F.substr(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card_holds(found: Column) -> Column:
    return bound(_digits(found), lambda d: F.length(d).between(12, 19) & _luhn(d))


def _larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of 0 and the numbers before each place of ``values``, and of all of them at the end.

    An array can only grow by being copied. So blocks of about the root of the
    length grow on their own, each from what the blocks before it gave.
    """
    def grown(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def joined(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda part: F.aggregate(part, F.lit(0), combine))
        return bound(grown(whole, F.lit(0)), lambda starts: F.concat(
            F.flatten(F.transform(blocks, lambda part, i: F.slice(grown(part, F.get(starts, i)), 1, F.size(part)))),
            F.array(F.element_at(starts, -1))))

    def blocked(v: Column) -> Column:
        return bound(F.greatest(F.ceil(F.sqrt(F.size(v))), F.lit(1)).cast("int"), lambda size: bound(
            F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / size).cast("int")), lambda i: F.slice(v, i * size + 1, size)),
            joined))

    return bound(values, blocked)


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: structs of ``start``, ``end``, ``found`` and the text ``before`` since the last."""
    def placed(m: Column) -> Column:
        pairs = F.zip_with(m["found"], F.slice(m["gaps"], 1, F.size(m["found"])),
                           lambda a, b: F.struct(a.alias("found"), b.alias("before")))
        lengths = F.transform(pairs, lambda x: F.length(x["before"]) + F.length(x["found"]))
        return bound(running(lengths, lambda a, x: a + x), lambda ends: F.transform(pairs, lambda x, i: F.struct(
            (F.get(ends, i) + F.length(x["before"])).alias("start"), F.get(ends, i + 1).alias("end"),
            x["found"].alias("found"), x["before"].alias("before"))))

    return bound(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                          F.split(text, pattern, -1).alias("gaps")), placed)


def _spans(text: Column, kind: int, pattern: str, needs: Column, holds: Callable[[Column], Column] | None = None) -> Column:
    found = matches(text, pattern)
    if holds:
        found = F.filter(found, lambda m: holds(m["found"]))
    spans = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))
    return F.when(needs, spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def fixed_format_spans(text: Column) -> Column:
    """Spans ``(start, kind, end)`` of the fixed formats, sorted; characters, with the end left out."""
    number = text.rlike("[0-9]")
    return F.sort_array(F.concat(
        _spans(text, 0, _EMAIL, F.contains(text, F.lit("@"))),
        _spans(text, 1, _IP, number, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        _spans(text, 2, _CARD, number, _card_holds),
        _spans(text, 3, _PHONE, F.contains(text, F.lit("+")), lambda m: F.length(_digits(m)).between(9, 15))))


def _vote(private: Column, harmless: Column) -> Column:
    return F.when(private, 2).when(harmless, 1).otherwise(0)


def candidates(text: Column) -> Column:
    """Words with a digit: structs of ``start``, ``end`` and ``code``, which holds their votes and features."""
    def coded(m: Column) -> Column:
        word, size = m["found"], m["end"] - m["start"]
        before = F.lower(F.right(m["before"], F.lit(20)))
        votes = [_vote(word.rlike("^[A-Fa-f0-9]{24,}$|^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=-]{20,}$"), size < 8),
                 _vote(word.rlike("^(?:" + "|".join(TOKEN_PREFIXES) + ")"), word.rlike(r"^(?:19|20)[0-9]{2}\.?$|^[vV]?[0-9]{1,3}(?:\.[0-9]{1,3})?\.?$")),
                 _vote(before.rlike(rf"(?:{'|'.join(CUES)})\W*$"), before.rlike(rf"(?:{'|'.join(HARMLESS)})\W*$"))]
        length = F.when(size < 8, 0).when(size < 16, 1).when(size < 32, 2).otherwise(3)
        letters = word.rlike("[A-Za-z]").cast("int")
        code = votes[0] + 3 * votes[1] + 9 * votes[2] + 27 * length + 108 * letters
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), code.alias("code"))

    return F.when(text.rlike("[0-9]"), F.transform(matches(text, _WORD), coded))


def _votes(code: int) -> tuple[int, int, int]:
    return code % 3, code // 3 % 3, code // 9 % 3


def _features(code: int) -> list[float]:
    return [1.0, *(float(v == k) for v in _votes(code) for k in (1, 2)), *(float(code // 27 % 4 == k) for k in (1, 2, 3)),
            float(code // 108)]


def labeler_posteriors(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """The chance that a word with each combination of votes is private, by expectation-maximisation."""
    def opinion(code: int) -> float:
        votes = [v for v in _votes(code) if v]
        return (0.5 + sum(v == 2 for v in votes)) / (1 + len(votes)) if votes else 0.1

    chance = {code: opinion(code) for code in counts}
    for _ in range(rounds):
        mass = [sum(n * (1 - chance[c]) for c, n in counts.items()), sum(n * chance[c] for c, n in counts.items())]
        table = [[[0.1 + sum(n * (chance[c] if private else 1 - chance[c]) for c, n in counts.items() if _votes(c)[k] == vote)
                   for vote in range(3)] for k in range(3)] for private in (0, 1)]
        for code in counts:
            odds = [math.log(mass[p] + 0.1) + sum(math.log(table[p][k][v] / sum(table[p][k])) for k, v in enumerate(_votes(code)))
                    for p in (0, 1)]
            chance[code] = 1 / (1 + math.exp(min(700.0, odds[0] - odds[1])))
    return chance


def train_classifier(counts: dict[int, int], chance: dict[int, float], rounds: int = 500) -> list[float]:
    """Logistic weights of the features, by gradient steps over the combinations that occur."""
    weights = [0.0] * len(_features(0))
    heavy = {code: math.log1p(n) for code, n in counts.items()}  # so that rare combinations count, too
    total = sum(heavy.values()) or 1.0
    for _ in range(rounds):
        step = [0.0] * len(weights)
        for code, n in heavy.items():
            x = _features(code)
            miss = chance[code] - 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x, strict=True))))
            step = [s + n * miss * v / total for s, v in zip(step, x, strict=True)]
        weights = [w + 2 * s for w, s in zip(weights, step, strict=True)]
    return weights


def learn_identifiers(docs: DataFrame, text_col: str = "text") -> list[int]:
    """Codes of the votes and features that the classifier takes for private, learned from all texts."""
    rows = docs.select(F.explode(candidates(F.col(text_col))).alias("word")).groupBy("word.code").count().collect()
    counts = {r["code"]: r["count"] for r in rows}
    weights = train_classifier(counts, labeler_posteriors(counts))
    return sorted(c for c in counts if sum(w * v for w, v in zip(weights, _features(c), strict=True)) > 0 and 2 in _votes(c))


def find_private(docs: DataFrame, identifier_codes: list[int], text_col: str = "text") -> DataFrame:
    """``docs`` with ``private``: sorted spans ``(start, kind, end)``, where kind is a place in ``KINDS``.

    An identifier that lies within a fixed format is left out. A null text has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    kind = KINDS.index("identifier")

    def more(fixed: Column) -> Column:
        own = F.filter(candidates(text), lambda c: c["code"].isin(identifier_codes))
        added = F.transform(own, lambda c: F.struct(c["start"].alias("start"), F.lit(kind).alias("kind"), c["end"].alias("end")))
        every = F.sort_array(F.concat(fixed, F.coalesce(added, F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
        return F.when(F.size(F.coalesce(own, F.array())) == 0, fixed).otherwise(bound(every, outside))

    def outside(spans: Column) -> Column:  # an identifier sorts behind the fixed formats that start with it
        reach = running(F.transform(spans, lambda s: F.when(s["kind"] == kind, 0).otherwise(s["end"])), _larger)
        return bound(reach, lambda r: F.filter(spans, lambda s, i: (s["kind"] != kind) | (s["end"] > F.get(r, i))))

    return docs.withColumn("private", bound(fixed_format_spans(text), more))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans give one mark."""
    names, size = F.array(*map(F.lit, KINDS)), 1024

    def between(parts: Column, start: Column, end: Column) -> Column:  # characters are counted from a part's start, not the text's
        first, last = F.floor(start / size).cast("int"), F.floor(end / size).cast("int")
        return F.substr(F.array_join(F.slice(parts, first + 1, last - first + 1), ""), start % size + 1, end - start)

    def replaced(parts: Column, done: Column) -> Column:
        marks = F.transform(spans, lambda s, i: F.when(s["start"] >= F.get(done, i), F.concat(
            between(parts, F.get(done, i), s["start"]), F.lit("<"), F.get(names, s["kind"]), F.lit(">"))).otherwise(""))
        return F.concat(F.array_join(marks, ""), between(parts, F.element_at(done, -1), F.length(text)))

    whole = bound(F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{size}}}"), F.lit(0)), lambda parts: bound(
        running(F.transform(spans, lambda s: s["end"]), _larger), lambda done: replaced(parts, done)))
    return F.when(F.size(spans) == 0, text).otherwise(whole)
