import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodwire.llm.quality import COMMON_WORDS, jensen_shannon, judge, learn_references

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_scan(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a b", "a b c a b c", "x " * 5000, "é\n\né\n \n \né", "# $\n# $", "tail\x0bof\x0cline\r\n\x00 z", "    w"]
    texts += ["".join(rng.choice(("a", "B ", "cc\n", "d", " ", "é ", "|", "\t")) for _ in range(rng.randrange(900))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, rng.choice(("en", None, "xx")), 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, n_words int")
    got = judge(docs, learn_references(docs)).select("doc_id", "quality.*").collect()
    assert len(got) == len(texts)
    for r in got:
        n, chars, symbols, lines, repeated = brute(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated), r
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) and not (r.base_failed and r.kept)


def test_distance(spark):
    rows = spark.createDataFrame([([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]), ([1.0, 0.0, 0.0], [0.0, 0.5, 0.5])], "p array<double>, q array<double>")
    assert [r.d for r in rows.select(jensen_shannon(F.col("p"), F.col("q")).alias("d")).collect()] == pytest.approx([0, 1])


def test_labelled_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").withColumnRenamed("quality", "good")
    judged = judge(docs, learn_references(docs)).join(labels, "doc_id").where("not quality.base_failed")
    rates = {r.good: r.kept for r in judged.groupBy("good").agg(F.avg(F.col("quality.kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.99 and rates[0] < 0.1


def test_copies_of_a_junk_text_do_not_move_the_reference(spark):
    # The texts are made up for the test.
    rng = random.Random(2)
    words = [*COMMON_WORDS["en"][:6] * 40, *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))]
    good = [(" ".join(rng.choice(words) for _ in range(400)), "en") for _ in range(60)]
    junk = (" ".join(f"of x{i}" for i in range(200)), "en")
    docs = spark.createDataFrame(good + [junk] * 30, "text string, lang string")
    judged = judge(docs, learn_references(docs))
    assert judged.where("quality.kept").count() == len(good)
    alone = learn_references(spark.createDataFrame([*good, junk], docs.schema))
    assert learn_references(docs).words["en"] == pytest.approx(alone.words["en"])


def test_no_documents_and_unlisted_languages(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert judge(empty, learn_references(empty)).count() == 0
    assert all(len(set(words)) == len(words) for words in COMMON_WORDS.values())
    other = spark.createDataFrame([(" ".join(f"w{i}" for i in range(200)), "xx")], "text string, lang string")
    assert judge(other, learn_references(other)).first().quality.kept
