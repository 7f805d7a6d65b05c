"""Score texts for quality by logistic regression on hashed word n-grams.

The model is fitted to labelled documents one after another. Each update follows
the regularised leader: the weights that would have been best so far, held near
zero where little was seen. A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.llm.storage import computed, staged, table
from solarlake.llm.words import ALPHANUMERIC, MULTIPLIERS, byte_classes, hash_words, mixed, text_pieces

#: N-grams fall into two to this power buckets.
BUCKET_BITS = 20
#: The model is fitted to about this many labelled documents at most, chosen by a hash of their ids.
MOST_LABELLED = 20_000
LEARNING_RATE = 10.0
#: Weights of n-grams whose summed gradients stay below this are zero.
SPARSITY = 0.01
#: Runs of ASCII punctuation, which count as words of their own.
_SYMBOLS = byte_classes(bytes([*range(0x21), *range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x7F, 0x100)]))
_BIAS = 1 << BUCKET_BITS


def hashed_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket numbers and values of the single words and word pairs of whole texts.

    Yields runs of consecutive texts: where the buckets of each text start and
    end, the buckets and their values. Values are roots of counts, scaled to
    length one for each text. All pairs of a word with itself share a bucket, so
    that stuttering is recognised whatever the word. Null counts as empty.
    """
    for start, stop, data, rows in text_pieces(texts):
        words, symbols = hash_words(data, rows, ALPHANUMERIC), hash_words(data, rows, _SYMBOLS)
        places = np.concatenate([words.starts, symbols.starts])
        order = np.argsort(places, kind="stable")
        single = np.concatenate([words.hashes, symbols.hashes])[order]
        row = np.searchsorted(rows, places[order], side="right") - 1
        same_row = row[1:] == row[:-1]
        first, second = single[:-1][same_row], single[1:][same_row]
        pairs = mixed(np.where(first == second, np.uint64(0), first * MULTIPLIERS[0] + second * MULTIPLIERS[1]))
        buckets = (np.concatenate([single, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        keys, counts = np.unique((np.concatenate([row, row[1:][same_row]]) << BUCKET_BITS) | buckets, return_counts=True)
        row = keys >> BUCKET_BITS
        totals = np.bincount(row, weights=counts, minlength=stop - start)
        yield np.searchsorted(row, np.arange(stop - start + 1)), keys & (_BIAS - 1), np.sqrt(counts / totals[row])


class RegularisedLeader:
    """Weights of a logistic regression, updated one example at a time."""

    def __init__(self) -> None:
        self.gradients = np.zeros(_BIAS + 1)
        self.squares = np.zeros(_BIAS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.gradients[at]
        return -np.sign(pull) * np.maximum(np.abs(pull) - SPARSITY, 0) * LEARNING_RATE / (1 + np.sqrt(self.squares[at]))

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: bool) -> None:
        buckets, values = np.append(buckets, _BIAS), np.append(values, 1.0)
        weights = self.weights(buckets)
        gradient = (probability(weights @ values) - label) * values
        squares = self.squares[buckets]
        self.squares[buckets] = squares + gradient**2
        self.gradients[buckets] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / LEARNING_RATE * weights


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(labelled: DataFrame) -> np.ndarray:
    """Weights of all buckets, and of the constant at the end, learned from ``text`` and ``good``.

    Takes ``order`` too, which fixes the order of the examples. One task reads
    them all, one batch at a time, so pass a bounded number. Without rows all
    weights are zero.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RegularisedLeader()
        for batch in batches:
            labels = iter(batch.column("good").to_pylist())
            for edges, buckets, values in hashed_ngrams(batch.column("text")):
                for low, high in zip(edges[:-1], edges[1:], strict=True):
                    model.learn(buckets[low:high], values[low:high], next(labels))
        weights = model.weights(slice(None)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    in_order = labelled.select("order", "good", "text").repartition(1).sortWithinPartitions("order", "good", "text")
    row = staged(in_order.mapInArrow(learn, "weights binary"), "quality-model").first()
    return np.frombuffer(row.weights, dtype=np.float32) if row else np.zeros(_BIAS + 1, dtype=np.float32)


def score(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """Score whole texts: ``row`` (a struct of the columns ``keep``) and ``score`` from 0 to 1.

    Empty and null texts get the score of the constant alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def compute(texts: pa.Array) -> list[pa.Array]:
        weights = shared.value
        sums = [np.zeros(0)]
        for edges, buckets, values in hashed_ngrams(texts):
            total = np.concatenate([[0.0], np.cumsum(weights[buckets] * values)])
            sums.append(total[edges[1:]] - total[edges[:-1]])
        return [pa.array(probability(np.concatenate(sums) + float(weights[-1])), pa.float64())]

    return computed(docs, "text", keep, compute, "score double")


def held_out() -> Column:
    """One document in three, chosen by its id, which the model doesn't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``order``, ``good`` and ``text`` of about ``MOST_LABELLED`` labelled documents that aren't held out.

    Takes ``doc_id`` and ``quality`` (1: good, 0: not; null: no label) from
    ``labels``. Fewer labels are all taken; of more, those with the lowest hashes.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out())
    place = F.xxhash64("doc_id")
    share = min(1.0, MOST_LABELLED / max(known.count(), 1))
    limit = min(int(share * 2**64), 2**64 - 1) - 2**63
    chosen = known.where(place <= limit).select("doc_id", place.alias("order"), (F.col("quality") > 0).alias("good"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("order", "good", "text")


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    weights = fit(labelled_documents(docs, table(spark, data_dir, "labels")))
    scored = score(docs, weights, ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
