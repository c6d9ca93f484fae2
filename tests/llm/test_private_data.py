import random
import re

from pyspark.sql import functions as F

from moodwire.llm.private_data import KINDS, candidates, described, find_private, learn_identifiers, masked

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def holds(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == 1:
        return all(int(p) < 256 for p in found.split("."))
    if kind == 2:
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def brute(text):
    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if holds(kind, m.group()))


def test_fixed_formats_equal_plain_patterns(spark):
    # All personal data here is made up for the test.
    rng = random.Random(9)
    parts = ["a.b@mail.example.com", "x@y", "@", "1.2.3.4", "256.1.1.1", "00012.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (705) 555-5569", "+49", "é🙂", " ", " ", "\n", ".", "-", "_", "7", "42", "a@b.c_d@e.f", "+", "(", "word"]
    texts = [None, "", "a" * 50_000 + "@", "a@" + "b." * 5000 + "c", "1" * 30_000, "+1" * 5000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, code int")
    for r in find_private(docs, []).collect():
        assert [tuple(s) for s in r.private] == brute(r.text), r.text


def test_identifiers_are_learned_and_masked(spark):
    # The tokens and addresses are made up for the test.
    rng = random.Random(2)
    secrets = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(60)]
    rows = [f'some é words token = "{s}" and more, in version 3.' for s in secrets]
    rows += [f"chapter {i} was written in 19{i} and has {i} pages" for i in range(10, 99)] + ["mail me@example.org now"]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    found = find_private(docs, learn_identifiers(docs)).select(
        "text", described(F.col("private")).alias("spans"), masked(F.col("text"), F.col("private")).alias("clean")).collect()
    for r in found[:60]:
        assert r.spans.startswith("identifier:22:62") and r.clean == 'some é words token = "<identifier>" and more, in version 3.'
    assert all(r.spans == "" and r.clean == r.text for r in found[60:-1])
    assert found[-1].clean == "mail <email> now" and KINDS[0] == "email"


def test_no_documents(spark):
    empty = spark.createDataFrame([], "text string")
    assert find_private(empty, learn_identifiers(empty)).count() == 0


def test_long_texts_with_many_matches(spark):
    # All personal data here is made up for the test.
    items = ["7", "call +1 (705) 555-5569", "1.2.3.4", "é🙂", "x" * 3000, "mail a.b@mail.example.com", "tok9"]
    rng = random.Random(4)
    text = " ".join(items[0] if i % 50 else rng.choice(items) for i in range(100_000))
    docs = spark.createDataFrame([(text,)], "text string")
    code = docs.select(F.explode(candidates(F.lit("tok9")))).first()[0]["code"]
    row = find_private(docs, [code]).select("private", masked(F.col("text"), F.col("private")).alias("clean")).first()
    spans = brute(text) + [(m.start(), 4, m.end()) for m in re.finditer("tok9", text)]
    assert [tuple(s) for s in row.private] == sorted(spans)
    clean, done = "", 0
    for start, kind, end in sorted(spans):
        if start >= done:
            clean += text[done:start] + f"<{KINDS[kind]}>"
        done = max(done, end)
    assert row.clean == clean + text[done:]
