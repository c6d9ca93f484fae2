import random

from pyspark.sql import functions as F

from moodwire.llm.language import UNKNOWN, fit, identify


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = fit(docs.where("doc_id % 2 = 0"), sample=100)
    judged = identify(docs.where("doc_id % 2 = 1").select("text", "lang"), model)
    hits = judged.agg(F.avg((F.col("language.lang") == F.col("lang")).cast("int")), F.avg(F.col("language.recognised").cast("int"))).first()
    assert hits[0] > 0.97 and hits[1] > 0.9


def test_odd_texts_and_rejection(spark):
    rng = random.Random(1)
    rows = [(" ".join(rng.choice(w) for _ in range(40)), lang) for lang, w in
            (("aa", ["mano", "sole", "vento"]), ("bb", ["zug", "brück", "schnee"])) for _ in range(10)]
    rows += [(None, "aa"), ("mano", None), ("", "bb")]
    model = fit(spark.createDataFrame(rows, "text string, lang string"))
    texts = [None, "", "123 !?", "sole mano " * 200_000, "Schnee, Brück", "ΩΨΧ ΔΘ"]
    got = [r.language for r in identify(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), model).collect()]
    assert [g.lang for g in got[:5]] == [UNKNOWN] * 3 + ["aa", "bb"]
    assert [g.recognised for g in got] == [False] * 3 + [True, True, False]
    assert all(0 <= g.score <= 1 for g in got)


def test_copies_count_once_in_the_sample(spark):
    rows = [(f"mano sole vento {w}", "aa") for w in ("uno", "due", "tre")] * 400 + [("zug brück schnee", "bb")] * 3
    model = fit(spark.createDataFrame(rows, "text string, lang string"), sample=3)
    assert model.languages == ["aa"] * 3 + ["bb"]
    assert model.predict("sole vento")[0] == "aa"


def test_no_training_text(spark):
    model = fit(spark.createDataFrame([], "text string, lang string"))
    assert model.predict("some text") == (UNKNOWN, 0.0, False)
