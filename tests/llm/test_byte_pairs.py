import os
import random
from hashlib import sha256

import pytest
import tiktoken

from moodwire.llm import byte_pairs
from moodwire.llm.byte_pairs import SPLIT_PATTERN, load_codec, read_ranks
from moodwire.llm.token_digests import encoded_digests

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def odd_texts():
    rng = random.Random(8)
    texts = ["", " ", "\n\n  x", "don't we'll", "a" * 3000, "ab" * 900, "naïve Straße 日本語 🙂🙂", "\x00\x1c\x1d\x85　.", "<|endoftext|>"]
    texts += ["".join(rng.choice("aebcdth inéß12.,!\n\t") for _ in range(rng.randrange(400))) for _ in range(150)]
    texts += ["".join(rng.choice("theinanerd") for _ in range(n)) for n in (30, 70, 200, 511, 513, 2000)]
    return texts


def test_same_ids_as_the_standard_encoder_and_exact_round_trip(reference):
    codec = load_codec(RANKS)
    texts = odd_texts()
    for text, ids in zip(texts, codec.encode_all(texts), strict=True):
        assert ids == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_cache_bound_does_not_change_results(reference, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CACHED_PIECES", 10)
    codec = byte_pairs.BytePairCodec(read_ranks(RANKS))
    assert [codec.encode(t) for t in odd_texts()] == [reference.encode_ordinary(t) for t in odd_texts()]


def test_digests(spark, reference):
    rows = [(None, "null id"), (1, None), (2 ** 53 + 1, "large id"), *((i + 2, t) for i, t in enumerate(odd_texts()))]
    got = encoded_digests(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int"), RANKS).collect()
    for (i, text), r in zip(sorted(rows, key=lambda r: r[0] or 0), sorted(got, key=lambda r: r.id or 0), strict=True):
        ids = reference.encode_ordinary(text or "")
        assert (r.id, r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            i, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
