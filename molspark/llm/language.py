"""Language identification by a string kernel, learned from labelled texts.

A text is the set of its character n-grams of lengths 1 to LONGEST, each hashed to one of BUCKETS. The kernel of two texts
is the number of n-grams that are in both, over the geometric mean of their numbers. Landmark texts give the Nyström
approximation of that kernel, on which one ridge regression per language learns to tell it from the rest. Because the
kernel is a product of presence vectors, landmarks and regression weights multiply into one matrix of a row per bucket,
and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONGEST = 3
BUCKETS = 1 << 15
BATCH = 256
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}").search


def presence(text: str) -> np.ndarray:
    """For each bucket, whether the text has one of its n-grams; letter case does not count."""
    found = np.zeros(BUCKETS, bool)
    for start in range(0, len(text), 1_000_000):
        part = text[start : start + 1_000_000 + LONGEST - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST, len(codes))):
            grams = (grams[: len(codes) - n] ^ codes[n:]) * np.uint32(0x9E3779B1) + np.uint32(n)
            found[grams >> np.uint32(17)] = True
    return found


def normalized(rows: list[np.ndarray]) -> np.ndarray:
    found = np.stack(rows).astype(np.float32)
    found /= np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and a score from 0 to 1; UNKNOWN and 0 where it has no letter."""
        found = []
        for start in range(0, len(texts), BATCH):
            part = texts[start : start + BATCH]
            known = [i for i, text in enumerate(part) if text and self.languages and LETTER(text)]
            rows = [(UNKNOWN, 0.0)] * len(part)
            if known:
                scores = normalized([presence(part[i]) for i in known]) @ self.weights
                for i, best, score in zip(known, scores.argmax(1), scores.max(1), strict=True):
                    rows[i] = (self.languages[best], float(np.clip(score, 0, 1)))
            found += rows
        return found


def fit(vectors: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Learns from normalized presence vectors; the landmarks are the first of them, so these should be in random order."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    marks = vectors[:landmarks]
    values, axes = np.linalg.eigh((marks @ marks.T).astype(float))
    axes = axes[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    features = vectors @ marks.T @ axes
    targets = np.array(labels)[:, None] == np.array(languages)
    # Each language counts alike, however many of the texts are in it.
    weight = (1 / targets.sum(0))[targets.argmax(1)][:, None] * len(labels) / len(languages)
    learned = np.linalg.solve(features.T @ (weight * features) + ridge * len(labels) / landmarks * np.eye(features.shape[1]), features.T @ (weight * targets))
    return LanguageModel(languages, (marks.T @ (axes @ learned)).astype(np.float32))


@F.pandas_udf(T.BinaryType())
def packed_presence(texts: pd.Series) -> pd.Series:
    return pd.Series([np.packbits(presence(text)).tobytes() for text in texts], dtype=object)


def train(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 250) -> LanguageModel:
    """Learns from at most `per_language` texts of each language, picked by a hash of their ids.

    Rows without an id, text or language are left out. Only these texts' presence vectors, of 4 kB each, go to the driver.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    known = labelled.select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("id is not null and lang is not null and text is not null")
    picked = known.select("id", "lang").withColumn("place", place).where(F.col("place") <= per_language).drop("place").distinct()
    # The picked ids are as bounded as the model itself, so texts stay where they are.
    rows = known.join(F.broadcast(picked), ["id", "lang"], "left_semi").select("id", "lang", packed_presence("text").alias("found")).collect()
    rows = sorted(rows, key=lambda row: (hash((row.id * 2654435761) % 2**32), row.id, row.lang, row.found))
    vectors = [np.unpackbits(np.frombuffer(row.found, np.uint8)).astype(bool) for row in rows]
    return fit(normalized(vectors) if rows else np.empty((0, BUCKETS)), [row.lang for row in rows])


def predicted(df: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A column (lang, score) for a text column. The model has a fixed size for each language and is broadcast."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.predict(texts.tolist()), columns=["lang", "score"])

    return predict(text)
