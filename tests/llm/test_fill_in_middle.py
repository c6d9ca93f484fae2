import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from moodwire.llm.fill_in_middle import fill_in_middle, parts, restored


def brute(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (prefix, middle, suffix)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (prefix, middle, suffix)


def test_equals_units_cut_one_by_one(spark):
    rng = random.Random(3)
    pieces = ["word", "a", " ", "\n", "\r\n", "é", "🙂", "$1", "\\", "<", "P>", "<P", "7", "\u0000", "<M>"]
    texts = [None, "", "x", "<S>", "a" * 300_000, "é1 " * 100_000, "ab " * 100_000]
    texts += ["".join(rng.choice(pieces[:-1] if i % 9 else pieces) for _ in range(rng.randrange(1, 60))) for i in range(400)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id here", "x", 1), (8, texts[8], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    form, output = F.col("form"), F.col("output")
    got = fill_in_middle(docs).select("id", "n", "form", "output", parts(output, form).alias("parts"), restored(output, form).alias("back"))
    seen = [(r.id, r.n, r.form, r.output, tuple(r.parts) if r.parts else None, r.back) for r in got.collect()]
    want = [(i, *brute(i, t), t or "") for i, t, *_ in rows]
    assert sorted(seen, key=str) == sorted(want, key=str)
    assert {s[2] for s in seen} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id string, text string")).count() == 0
