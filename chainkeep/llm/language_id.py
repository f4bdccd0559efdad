"""Language identification with string kernels.

Two texts are as alike as the character n-grams (one to three letters) that
both contain: the blended-spectrum presence kernel, divided by the geometric
mean of the texts' own numbers of n-grams.  Kernel ridge regression is fitted one language against
the rest in the space that a few landmark texts span (Nyström).  Scoring a batch
is a product of three matrices: presence in the texts, presence in the
landmarks, and landmark weights.  The last two are multiplied once, at fitting.

The fit reads at most ``SLOTS`` labelled texts of each language; scoring reads
every whole text.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts of each language that the fit reads at most, and landmarks of each.
SLOTS = 400
LANDMARKS = 64
RIDGE = 1e-3
FEATURE_BITS = 18
UNKNOWN = "und"
SPACE = 32


def _is_letter(c: str) -> bool:
    return unicodedata.category(c)[0] == "L"


#: Letters of the basic plane in lower case; everything else is a space.
_FOLD = np.array([ord(low) if _is_letter(c := chr(i)) and len(low := c.lower()) == 1 else i if _is_letter(c) else SPACE
                  for i in range(1 << 16)], np.uint32)


def letters(text: str) -> np.ndarray:
    """Code points of a text, folded."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    high = points >= 1 << 16
    folded = _FOLD[np.where(high, SPACE, points)]
    if high.any():
        kinds, of = np.unique(points[high], return_inverse=True)
        folded[high] = np.array([p if _is_letter(chr(p)) else SPACE for p in kinds.tolist()], np.uint32)[of]
    return folded


def ngrams(points: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Numbers of the distinct n-grams of one to three letters; ``seen`` is scratch space, all False."""
    a = (points + np.uint32(1)) * np.uint32(2654435761)
    b = (a[:-1] ^ (a[:-1] >> np.uint32(15))) * np.uint32(2246822519) + a[1:]
    c = (b[:-1] ^ (b[:-1] >> np.uint32(13))) * np.uint32(3266489917) + a[2:]
    for g in (a, b, c):
        seen[(g * np.uint32(668265263)) >> np.uint32(32 - FEATURE_BITS)] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass
class LanguageModel:
    """Weights of each n-gram for each language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; UNKNOWN and 0 without a letter or a model."""
        seen = np.zeros(1 << FEATURE_BITS, bool)
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i, text in enumerate(texts):
            if not text or not self.languages:
                continue
            points = letters(text)
            if (points != SPACE).any():
                found = ngrams(points, seen)
                margins = self.weights[found].sum(axis=0) / np.sqrt(len(found))
                best = int(margins.argmax())
                names[i], scores[i] = self.languages[best], min(max((margins[best] + 1) / 2, 0), 1)
        return names, scores


def fit_kernel(grams: list[np.ndarray], labels: list[str]) -> LanguageModel:
    """Nyström kernel ridge regression on texts given as sorted n-gram numbers."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 0), np.float32))
    marks = [i for name in languages for i in [j for j, x in enumerate(labels) if x == name][:LANDMARKS]]
    known = np.unique(np.concatenate([grams[i] for i in marks]))
    place = np.full(1 << FEATURE_BITS, -1)
    place[known] = np.arange(len(known))
    basis = np.zeros((len(known), len(marks)), np.float32)
    for column, i in enumerate(marks):
        basis[place[grams[i]], column] = 1 / np.sqrt(len(grams[i]))
    kernel = np.array([basis[at[at >= 0]].sum(axis=0) / np.sqrt(len(g)) for g in grams for at in [place[g]]], np.float64)
    targets = np.array([[1.0 if x == name else -1.0 for name in languages] for x in labels])
    inner = kernel[marks]
    left = kernel.T @ kernel + RIDGE * len(grams) * inner + 1e-8 * np.eye(len(marks))
    alpha = np.linalg.lstsq(left, kernel.T @ targets, rcond=None)[0]
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    weights[known] = basis @ alpha
    return LanguageModel(languages, weights)


def fit_languages(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on rows where ``learn`` holds and the language is known.

    Each language has ``SLOTS`` slots; a document falls into one by a hash of
    its id, and the smallest hash stays.
    """
    key = F.xxhash64(doc_id)
    usable = docs.filter(learn & F.col(lang).isNotNull())
    chosen = (usable.groupBy(F.col(lang).alias("chosen_lang"), F.pmod(key, F.lit(SLOTS)).alias("slot"))
              .agg(F.min(key).alias("chosen_key")))

    @F.pandas_udf("array<int>")
    def grams(texts: pd.Series) -> pd.Series:
        seen = np.zeros(1 << FEATURE_BITS, bool)
        return pd.Series([ngrams(p, seen).astype(np.int32) if t and ((p := letters(t)) != SPACE).any() else None for t in texts])

    # At most SLOTS rows a language, so this side can be sent to every executor.
    rows = (usable.select(F.col(lang).alias("name"), key.alias("key"), F.col(text).alias("body"))
            .join(F.broadcast(chosen), (F.col("name") == F.col("chosen_lang")) & (F.col("key") == F.col("chosen_key")))
            .select("name", "key", grams("body").alias("grams"))
            .groupBy("name", "key").agg(F.min("grams").alias("grams")).orderBy("name", "key").collect())
    rows = [r for r in rows if r["grams"]]  # a filter in the query would run on all texts, before the join
    return fit_kernel([np.array(r["grams"]) for r in rows], [r["name"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column: struct of lang_pred and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(list(texts))
        return pd.DataFrame({"lang_pred": names, "score": scores})
    return predicted(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of the id; never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents in a language that the model can tell; null texts and texts without a letter go."""
    found = identify(docs, fit_languages(docs, ~held_out()))
    return docs.select(F.struct("*").alias("row"), found.alias("found")).filter(F.col("found.lang_pred") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and score of every document, with the held-out quarter marked."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit_languages(docs, ~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")
