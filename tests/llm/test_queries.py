"""Columns of the training-data queries, on small tables that the test makes up, against plain Python."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from moodwire.llm import queries
from moodwire.llm.byte_pairs import read_ranks

WORD = re.compile("[^\x20\x09-\x0D]+")


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def made_documents():
    rng = random.Random(5)
    english = "the of and to in is that it was for on with as river stone house night people under".split()
    german = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()
    texts = [None, "", " \n\t", "word", "two words", "é🙂 <P> odd", "1 2 3", "Ähm, l'été! ½ #*$"]
    languages = [None] * len(texts)
    for i in range(70):
        lang, words = (("en", english), ("de", german))[i % 2]
        lines = [" ".join(rng.choice(words) + rng.choice(["", "", "", str(rng.randrange(99))]) for _ in range(12)) for _ in range(rng.randrange(1, 12))]
        texts.append("\n".join(lines + lines[:i % 3]))
        languages.append(lang)
    texts += [texts[20]] * 3 + [texts[21] + " end", texts[22].upper(), texts[23] + "\n" + texts[24], "mail a.b@example.org or +1 (705) 555-5569 at 1.2.3.4"]
    return [(i * 3 + 1, t, lang, "web", 0) for i, (t, lang) in enumerate(zip(texts, languages + ["en"] * 7, strict=True))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = made_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(3).write.parquet(f"{folder}/documents.parquet")
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=8).round(2).tolist(), i % 3) for i in range(150)]
    vectors += [(150 + i, [x * 2 for x in vectors[i][1]], i % 3) for i in range(20)]
    vectors += [(200, None, 1), (250, [0.0] * 8, 1), (300, [float("nan")] * 8, 1), (301, vectors[4][1], None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder, {i: t or "" for i, t, *_ in rows}, vectors


def by_id(frame):
    rows = frame.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_tokens_and_shards(spark, tables):
    folder, texts, _ = tables
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=read_ranks(ranks), special_tokens={})
    tokens = by_id(queries.document_tokens(spark, folder))
    for i, text in texts.items():
        ids = encoding.encode_ordinary(text)
        assert (tokens[i].n_tokens, tokens[i].ids_sha256, tokens[i].decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(text))
    pieces = {}
    for r in queries.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in texts.items():
        ids, own = np.array([*encoding.encode_ordinary(text), 1], "<u4"), sorted(pieces[i], key=lambda r: r.start)
        assert sum(r.length for r in own) == len(ids) and {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)

    shards = by_id(queries.document_shards(spark, folder))
    slots = {}
    for i, text in texts.items():
        r = shards[i]
        assert (r.size, r.text_crc32, r.law) == (len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        assert r.grown_shard in (r.shard, 8) and 0 <= r.shard < 8
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_languages_and_quality(spark, tables):
    folder, texts, _ = tables
    languages = by_id(queries.document_languages(spark, folder))
    for i, text in texts.items():
        r = languages[i]
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert r.lang_pred in (("en", "de") if any(c.isalpha() for c in text) else ("und",))
    judged = by_id(queries.document_quality(spark, folder))
    for i, text in texts.items():
        words, seen, repeated_lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeated_lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        r = judged[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), repeated_lines, len(covered), failed), text
        assert not (failed and r.kept)


def groups_of(links, ids):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_and_repeated_texts(spark, tables):
    folder, texts, _ = tables
    shingles = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles[i] = {tuple(words[j:j + 2]) for j in range(max(1, len(words) - 1))} if words else set()
    links = [(a, b) for a in texts for b in texts if a < b and shingles[a]
             and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])]
    group = groups_of(links, texts)
    found = by_id(queries.near_duplicate_documents(spark, folder))
    assert len(links) >= 6
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(shingles[i]), group[i], group[i] == i) for i in texts}

    seen, left = set(), by_id(queries.documents_without_repeats(spark, folder))
    for i, text in sorted(texts.items()):
        data, removed = text.encode(), [False] * len(text.encode())
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen:
                removed[start:start + 100] = [True] * 100
            seen.add(data[start:start + 100])
        spans = sum(r and not before for r, before in zip(removed, [False, *removed], strict=False))
        kept = bytes(b for b, r in zip(data, removed, strict=True) if not r)
        assert tuple(left[i])[1:] == (len(data), sum(removed), spans, digest(kept))


def test_private_data_digest(spark, tables):
    folder, texts, _ = tables
    found = by_id(queries.document_private_data(spark, folder))
    last = found[max(texts)]
    text = texts[max(texts)]
    spans = [f"{kind}:{text.index(s)}:{text.index(s) + len(s)}" for kind, s in
             (("email", "a.b@example.org"), ("phone", "+1 (705) 555-5569"), ("ip", "1.2.3.4"))]
    assert (last.n_email, last.n_ip, last.n_card, last.n_phone) == (1, 1, 0, 1)
    assert last.base_sha256 == digest(",".join(spans)) and set(spans) <= set(last.spans.split(","))
    assert found[1].base_sha256 == digest("") and set(found) == set(texts)


def test_fill_in_middle_digests(spark, tables):
    folder, texts, _ = tables
    found = by_id(queries.fill_in_middle_documents(spark, folder))
    for i, text in texts.items():
        units, key = re.findall("[A-Za-z]+|[^A-Za-z]", text), digest(f"1:{i}")
        h = [int(key[j:j + 8], 16) for j in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
        form, sizes = "spm" if h[3] % 100 < 20 else "psm", (len(prefix), len(middle))
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            form, sizes, output = "plain", (None, None), text
        assert tuple(found[i])[1:] == (len(units), form, *sizes, digest(output), digest(text))


def test_embeddings(spark, tables):
    folder, _, vectors = tables
    usable = {i: np.array(v, "f4").astype("f8") for i, v, _ in vectors if v is not None and np.isfinite(v).all()}
    whole = {i: np.floor(v * 256).astype(int) for i, v in usable.items()}
    want = {(q, rank, i, score) for q in whole if q % 50 == 0
            for rank, (score, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q),
                                                     key=lambda s: (-s[0], s[1]))[:5], 1)}
    assert {tuple(r)[:4] for r in queries.nearest_embeddings(spark, folder).collect()} == want

    label = {i: k for i, _, k in vectors}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items() if v.any() and label[i] is not None}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    group, degree = groups_of(links, label), Counter(i for link in links for i in link)
    found = by_id(queries.near_duplicate_embeddings(spark, folder))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (degree[i], group[i], group[i] == i) for i in label}
