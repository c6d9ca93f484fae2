import os
import random
from collections import Counter, defaultdict
from functools import lru_cache, reduce
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from moodwire.llm.alignment import Fragment, aligned_blocks, document_links, load_tokenizers, pair_counts, ranges

RANKS, PIECES, JSON = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json"))


@lru_cache
def both_tokenizers():
    first = tokenizers.Tokenizer.from_file(JSON)
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=PIECES)


def brute_groups(text):
    """Groups as pairs of id lists, from the offsets at which both sides' tokens end."""
    first, second = both_tokenizers()
    letters = {c: b for b, c in byte_letters().items()}
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return []
    groups, a_end, b_end, own = [], 0, 0, ([], [])
    while a or b:
        side = 0 if a_end <= b_end and a else 1
        i, t = (a, b)[side].pop(0)
        own[side].append(i)
        a_end, b_end = a_end + len(t) * (side == 0), b_end + len(t) * side
        if a_end == b_end:
            groups.append(own)
            own = ([], [])
    return groups


def byte_letters():
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


def made_up_texts():
    rng = random.Random(5)
    pieces = ["hello", " world", " ", "  ", "\n", "é", "🙂", "１", "don't", " 12345", "<s>", "<|endoftext|>", "ab" * 9, "\t", " антон", "中文", "=" * 20]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 50))) for _ in range(150)]
    return [None, "", " ", "x ", " x  ", "a▁b", "ab" * 700, "中文字" * 900, "one two " * 400 + "y" * 1500 + " end ", *texts, texts[0], texts[0]]


@pytest.mark.parametrize("range_chars", [1 << 16, 40])
def test_equals_counting_every_link(spark, range_chars):
    texts = made_up_texts()
    rows = [(i if i != 12 else None, t, 0) for i, t in enumerate(texts)]
    blocks = aligned_blocks(spark.createDataFrame(rows, "doc_id long, text string, block int"), RANKS, PIECES, range_chars=range_chars)
    counts = pair_counts(blocks)
    groups = [brute_groups(t or "") for t in texts]
    times = [Counter((a, b) for own in g for a in own[0] for b in own[1]) for g in groups]
    docs = Counter(pair for t in times for pair in t)
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    assert {(r.a, r.b): (r.docs, r.best) for r in counts.collect()} == {p: (n, n == most[p[0]]) for p, n in docs.items()}
    want = []
    for (i, *_), own, t in zip(rows, groups, times):
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        want.append((i, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), t.total(),
                     sum(n for p, n in t.items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in t.items()),
                     sha256(shown.encode()).hexdigest() if own else ""))
    assert sorted(map(tuple, document_links(blocks, counts).collect()), key=str) == sorted(want, key=str)


def test_fragments_join_to_the_whole_in_any_order():
    both = load_tokenizers(RANKS, PIECES)
    for text in made_up_texts():
        whole = both.align(" " + text) if text else None
        if whole:
            parts = [both.align(*r) for r in ranges(" " + text, 7)]
            from_left = reduce(Fragment.__add__, parts)
            from_right = reduce(lambda right, left: left + right, parts[::-1])
            for joined in (from_left, from_right):
                assert all((getattr(joined, n) == getattr(whole, n)).all() for n in ("a", "b", "a_sizes", "b_sizes"))


def test_no_documents(spark):
    blocks = aligned_blocks(spark.createDataFrame([], "doc_id string, text string"), RANKS, PIECES)
    assert document_links(blocks, pair_counts(blocks)).count() == 0
