"""Language identification by nearest centroid over hashed character n-grams.

A text becomes the normalised TF-IDF vector of its 1- to 3-grams of lower-cased
letters, with anything else between words read as one space. A language has
several centroids, clustered from labelled texts, since one language may hold
several kinds of text. A text gets the language of the centroid with the highest
cosine; one far from every centroid is marked as not recognised.

Document frequencies come from all training texts. Centroids are fitted on a
sample of about ``sample`` distinct texts a language, spread evenly by a hash of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 12
_BREAK = re.compile(r"[\W\d_]+")
_PIECE = 1 << 20


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed 1- to 3-gram occurs; all zero for a text without a letter."""
    counts = np.zeros(BUCKETS)
    words = _BREAK.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return counts
    words = f" {words} "
    for at in range(0, len(words), _PIECE):  # pieces overlap by the two characters that a 3-gram may reach over
        code = np.frombuffer(words[at:at + _PIECE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        own, gram = min(_PIECE, len(words) - at), code
        for size in (1, 2, 3):
            if size > 1:
                gram = gram[:len(code) - size + 1] * np.uint32(0x9E3779B1) + code[size - 1:]
            mixed = (gram ^ gram >> np.uint32(15)) * np.uint32(0x85EBCA6B)
            counts += np.bincount(mixed[:own] >> np.uint32(20), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: float

    def vector(self, text: str | None) -> np.ndarray:
        weights = np.log1p(gram_counts(text)) * self.idf
        return weights / max(np.linalg.norm(weights), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine (0 to 1) and whether the text is near enough to be recognised."""
        vector = self.vector(text)
        if not vector.any() or not self.languages:
            return UNKNOWN, 0.0, False
        cosines = self.centroids @ vector
        best = int(np.argmax(cosines))
        score = float(np.clip(cosines[best], 0, 1))
        return self.languages[best], score, score >= self.least_cosine


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen += gram_counts(text) > 0
            texts += 1
    yield pd.DataFrame({"gram": np.arange(-1, BUCKETS), "texts": np.append(texts, seen)})


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids by spherical k-means, started from mutually distant vectors."""
    centres = vectors[:1]
    for _ in range(min(count, len(vectors)) - 1):
        centres = np.vstack((centres, vectors[np.argmin((vectors @ centres.T).max(1))]))
    for _ in range(rounds):
        near = (vectors @ centres.T).argmax(1)
        sums = np.array([vectors[near == i].sum(0) for i in range(len(centres)) if (near == i).any()])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 1000, centroids: int = 4,
        least_cosine: float = 0.3) -> LanguageModel:
    """A model of the languages in ``labelled``; rows with a null text or language are left out."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    frequencies = {r.gram: r.texts for r in rows.select("text").mapInPandas(
        _document_frequencies, "gram int, texts long").groupBy("gram").agg(F.sum("texts").alias("texts")).collect()}
    texts = frequencies.get(-1, 0)
    idf = np.log((1 + texts) / (1 + np.array([frequencies.get(i, 0) for i in range(BUCKETS)]))) + 0.1
    model = LanguageModel(idf, np.zeros((0, BUCKETS)), [], least_cosine)

    distinct = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    share = {r.lang: sample / r.texts for r in distinct.collect()}
    if not share:
        return model
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    taken = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("lang"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "vector": [model.vector(t) for t in batch["text"]]})

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        found = np.stack(group["vector"].to_numpy())
        found = cluster(found[found.any(1)], centroids) if found.any() else found[:0]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(found)})

    clustered = rows.where(chance < taken).distinct().mapInPandas(vectors, "lang string, vector array<double>") \
        .groupBy("lang").applyInPandas(fitted, "lang string, centroid array<double>").collect()
    clustered.sort(key=lambda r: (r.lang, r.centroid))
    model.languages = [r.lang for r in clustered]
    model.centroids = np.array([r.centroid for r in clustered]).reshape(-1, BUCKETS)
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language`` (struct of lang, score, recognised); ``und`` and 0 for a text without a letter."""
    @F.pandas_udf("lang string, score double, recognised boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "recognised"])

    return docs.withColumn("language", predict(F.col(text_col)))
