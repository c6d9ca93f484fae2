import os
import random

import numpy as np
from tokenizers import Tokenizer

from moodwire.llm.packing import pack, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_pieces_hold_every_token_once_with_little_padding_and_even_cost():
    rng = random.Random(6)
    for _ in range(40):
        lengths = [rng.choice((1, 2, 64, 65, 200, int(rng.expovariate(1 / 40)) + 1)) for _ in range(rng.randrange(1, 60))]
        pieces = pack(lengths, 64)
        for doc, length in enumerate(lengths):
            own = sorted((s, n) for d, s, n, _, _ in pieces if d == doc)
            assert [s for s, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(n for _, n in own) == length
        by_sequence = {}
        for _, _, n, to, offset in pieces:
            assert offset == by_sequence.get(to, 0)
            by_sequence[to] = offset + n
        assert max(by_sequence.values()) <= 64 and len(by_sequence) == -(-sum(lengths) // 64)
    cost = np.zeros(10)
    for _, _, n, to, _ in pack([60] * 5 + [8] * 42, 64):
        cost[to] += n + n * n / 64
    assert cost.max() < 2.2 * np.median(cost)


def test_documents_equal_the_tokenizer_library(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = [(1, None), (2, ""), (3, "hello  world\n\n x"), (4, "naïve 日本語🙂 " * 900), (5, "<|endoftext|> a"), (None, "x"), (2 ** 53 + 1, "z" * 30_000)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, start int")
    got = {}
    for r in pack_documents(docs, RANKS).collect():
        got.setdefault(r.id, []).append((r.start, r.length, r.doc_tokens, np.frombuffer(r.ids, "<u4").tolist()))
    for i, text in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(got[i])
        assert sum((p[3] for p in pieces), []) == want and {p[2] for p in pieces} == {len(want)}
        assert all(p[1] == len(p[3]) for p in pieces)
    assert pack_documents(docs.where("doc_id < 0"), RANKS).count() == 0
