import random

import pytest

from moodwire.llm.repeats import without_repeats


def brute(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        b = (text or "").encode()
        gone = bytearray(len(b))
        for s in range(len(b) - length + 1):
            w = b[s:s + length]
            if w in seen:
                gone[s:s + length] = b"\1" * length
            seen.add(w)
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out[i] = (bytes(x for x, g in zip(b, gone, strict=True) if not g), sum(gone), runs)
    return out


@pytest.mark.parametrize("group_runs", [20_000, 3])
def test_equals_a_scan_of_all_strings(spark, group_runs):
    rng = random.Random(5)

    def prose(n):
        return "".join(rng.choice("abc defé") for _ in range(n))

    shared = [prose(n) for n in (99, 100, 101, 130, 400)]
    texts = [None, "", "short", "a" * 350, "ab" * 200, shared[4], shared[4], shared[4][:250] + "X" + shared[4][250:]]
    for _ in range(60):
        texts.append("".join(rng.choice((prose(rng.randrange(90)), rng.choice(shared), rng.choice(shared)[20:])) for _ in range(5)))
    texts.append(prose(3000) * 3)
    rng.shuffle(texts)
    rows = [(5 * i - 40, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    got = {r.id: (bytes(r.kept), r.n_removed, r.n_spans) for r in without_repeats(docs, group_runs=group_runs).collect()}
    assert got == brute(rows, 100)


def test_rows_that_share_an_id(spark):
    rng = random.Random(6)
    long, short = ("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (900, 150))
    rows = [(7, long), (7, long), (7, short), (2, long[500:]), (None, long)]
    got = [(r.id, bytes(r.kept).decode()) for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(2, long[500:]), (7, long[:500]), (7, ""), (7, short), (None, long)], key=str)


def test_ids_of_text(spark):
    docs = spark.createDataFrame([("b", "x" * 120 + "b"), ("a", "a" + "x" * 120), (None, "y")], "doc_id string, text string")
    assert {(r.id, r.n_removed) for r in without_repeats(docs).collect()} == {("a", 119), ("b", 120), (None, 0)}


def test_empty_table_and_null_id(spark):
    odd = spark.createDataFrame([(None, "x" * 120), (1, "x" * 120)], "doc_id long, text string")
    assert sorted((r.id or 0, r.n_removed) for r in without_repeats(odd).collect()) == [(0, 0), (1, 119)]
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
