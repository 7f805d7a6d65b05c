"""Language of documents by rank-order n-gram profiles.

Every language is described by its most frequent character n-grams in order. A
document gets the language whose order its own most frequent n-grams disturb
least: the sum of how far each is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solarlake.llm.storage import computed, staged, table

#: N-grams of one to this many characters; words are padded with one blank.
LONGEST = 3
PROFILE_SIZE = 400
#: Characters are held in 21 bits; 0 marks what is not a letter.
_BITS = 21
UNKNOWN = "und"
#: More languages than this can't be real values of a language column.
MOST_LANGUAGES = 5000
#: Documents below this score resemble no profile.
MIN_SCORE = 0.1
_PARTS = 64
#: Counts of so many texts are held before they are summed.
_HELD_COUNTS = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case code of each code point that is a letter, else 0."""
    codes = np.zeros(0x110000, dtype=np.int64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            small = c.lower()
            codes[i] = ord(small) if len(small) == 1 else i
    return codes


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct character n-grams of the words of a text, coded as integers, and their counts."""
    codes = _letters()[np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), dtype=np.uint32)]
    blank = codes == 0
    codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
    grams, code = [codes[codes > 0]], codes
    for n in range(2, LONGEST + 1):
        code = (code[:-1] << _BITS) | codes[n - 1 :]
        inner = codes[1 : len(code) + 1] if n == 3 else np.ones(len(code), dtype=np.int64)
        grams.append(code[inner > 0] | (np.int64(n - 1) << 62 if n < 3 else 0))
    return np.unique(np.concatenate(grams), return_counts=True)


def _summed(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of several texts and their counts together."""
    grams, at = np.unique(np.concatenate([g for g, _ in counts]), return_inverse=True)
    return grams, np.bincount(at, weights=np.concatenate([n for _, n in counts]), minlength=len(grams)).astype(np.int64)


def _top(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties by code."""
    return grams[np.lexsort((grams, -counts))[:PROFILE_SIZE]]


@dataclass
class Profiles:
    """``ranks[i, k]`` is the place of ``grams[i]`` in language ``k``, or the profile size if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = _top(grams, counts)
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], PROFILE_SIZE)
        places = np.arange(len(top))[:, None]
        away = np.where(ranks == PROFILE_SIZE, PROFILE_SIZE, np.abs(ranks - places)).sum(axis=0)
        best = int(away.argmin())
        return self.languages[best], 1 - float(away[best]) / (PROFILE_SIZE * len(top))


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles of all values of ``lang`` from all rows with ``text`` and ``lang``.

    N-grams are counted over every row. The result has at most
    ``PROFILE_SIZE`` n-grams for each language.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                held: list[tuple[np.ndarray, np.ndarray]] = []
                for text in texts:
                    held.append(ngram_counts(text))
                    if len(held) == _HELD_COUNTS:
                        held = [_summed(held)]
                grams, n = _summed(held)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    counts = known.mapInPandas(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = [F.col("n").desc(), "gram"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("gram"), F.lit(_PARTS))).orderBy(*order)
    few = counts.withColumn("place", F.row_number().over(part)).where(F.col("place") <= PROFILE_SIZE)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    top = staged(few.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE), "profiles")
    languages = [r[0] for r in top.select("lang").distinct().orderBy("lang").limit(MOST_LANGUAGES + 1).collect()]
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"the language column has over {MOST_LANGUAGES} values")
    rows = top.select("lang", "gram", "place").toPandas()
    grams = np.unique(rows["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), PROFILE_SIZE, dtype=np.int32)
    columns = np.searchsorted(np.array(languages, dtype=object), rows["lang"].to_numpy(object)) if len(rows) else []
    ranks[np.searchsorted(grams, rows["gram"]), columns] = rows["place"] - 1
    return Profiles(languages, grams, ranks)


def identify(docs: DataFrame, profiles: Profiles, keep: list[str]) -> DataFrame:
    """Predict the language of whole texts.

    Returns ``row`` (a struct of the columns ``keep``), ``lang_pred`` and
    ``score`` (0 to 1, one less the mean distance as a share of the largest).
    A text that is null or has no letter gets ``und`` and 0; of equally near
    languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [shared.value.nearest(t.as_py()) for t in texts]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return computed(docs, "text", keep, compute, "lang_pred string, score double")


def held_out() -> F.col:
    """One document in four, chosen by its id, which profiles don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_known_language(docs: DataFrame) -> DataFrame:
    """Drop documents without letters and those that resemble no known language."""
    found = identify(docs, learn_profiles(docs.where(~held_out())), docs.columns)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE)).select("row.*")


def run_identify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from profiles of the labelled documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    found = identify(docs, learn_profiles(docs.where(~held_out())), ["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
