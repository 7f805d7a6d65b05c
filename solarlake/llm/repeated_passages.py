"""Passages that documents share, by a sparse suffix array.

Suffixes are kept only where a hash of their first words is the least of its
surroundings, so two copies of a passage keep the same ones. Sorted, suffixes
with the same beginning are neighbours, and those that only one text has drop
out. Around the others, every suffix that passes through them is sorted by as
many words as a passage has: it is shared if its neighbours include another
text. So a passage is found whatever longer or shorter ones overlap it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.llm.storage import staged, table
from solarlake.llm.words import SPACED, hash_words, runs, text_pieces

#: Passages of this many words or more are found.
PASSAGE_WORDS = 50
#: A suffix is chosen by its first words, as the least of so many neighbours;
#: together they fit in a passage.
PREFIX_WORDS = 16
NEIGHBOURS = PASSAGE_WORDS - PREFIX_WORDS + 1
_SUFFIX = "first bigint, text_key bigint, at bigint"


def _chosen(prefix: np.ndarray) -> np.ndarray:
    """For each passage of a text, the place of the suffix chosen in it."""
    around = np.lib.stride_tricks.sliding_window_view(prefix, NEIGHBOURS)
    return around.argmin(axis=1) + np.arange(len(around))


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and word hashes of each text that is long enough for a passage."""
    for row, _, data, rows in text_pieces(column):
        words = hash_words(data, rows, SPACED)
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            if b - a >= PASSAGE_WORDS:
                yield row + i, words.hashes[a:b]


def _suffix_batch(keys: pa.Array, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    none = np.zeros(0, np.int64)
    first = np.concatenate([none, *[f.view(np.int64) for _, f, _ in found]])
    rows = np.repeat(np.array([r for r, _, _ in found], np.int64), [len(f) for _, f, _ in found])
    at = np.concatenate([none, *[p for _, _, p in found]])
    return pa.RecordBatch.from_arrays([pa.array(first), keys.take(pa.array(rows)), pa.array(at)], ["first", "text_key", "at"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row, words in _texts(batch.column("text")):
            prefix = runs(words, PREFIX_WORDS)
            at = np.unique(_chosen(prefix))
            found.append((row, prefix[at], at))
        yield _suffix_batch(batch.column("text_key"), found)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage whose chosen suffix is among ``places``, by a hash of all its words."""
    for batch in batches:
        found, places = [], batch.column("places")
        for row, words in _texts(batch.column("text")):
            at = np.flatnonzero(np.isin(_chosen(runs(words, PREFIX_WORDS)), places[row].values.to_numpy()))
            found.append((row, runs(words, PASSAGE_WORDS)[at], at))
        yield _suffix_batch(batch.column("text_key"), found)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of a sorted partition that begin like one of another text.

    Those that begin like the partition's first or last row are all passed on,
    because their neighbours may lie in the next partition.
    """
    table = pa.Table.from_batches(batches)
    if not table.num_rows:
        return
    first, text = (table.column(c).to_numpy() for c in ("first", "text_key"))
    starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
    ends = np.append(starts[1:], len(first))
    met = np.repeat(text[starts] != text[ends - 1], ends - starts)
    edge = (first == first[0]) | (first == first[-1])
    table = table.append_column("met", pa.array(met)).append_column("edge", pa.array(edge))
    yield from table.filter(pa.array(met | edge)).to_batches()


def _shared(suffixes: DataFrame, name: str) -> DataFrame:
    """The suffixes whose ``first`` another text has too, found by sorting them."""
    order = ["first", "text_key", "at"]
    dealt = staged(suffixes, name).repartitionByRange(*order).sortWithinPartitions(*order)
    near = staged(dealt.mapInArrow(_neighbours, f"{_SUFFIX}, met boolean, edge boolean"), f"shared-{name}")
    across = near.where("edge").groupBy("first").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low <> high")
    late = near.where("not met").join(F.broadcast(across.select("first")), "first", "left_semi")
    return near.where("met").unionByName(late).select("text_key", "at")


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the word ranges of each text that touch or overlap."""
    for batch in batches:
        totals, spans = [], []
        for row in batch.column("ranges"):
            start, end = (row.values.field(c).to_numpy() for c in ("start", "end"))
            order = np.argsort(start)
            start, reach = start[order], np.maximum.accumulate(end[order])
            opens = np.concatenate([[True], start[1:] > reach[:-1]])
            start, end = start[opens], reach[np.append(opens[1:], True)]
            totals.append(int((end - start).sum()))
            spans.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist(), strict=True)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), pa.array(totals, pa.int64()), pa.array(spans, kind)], ["text_key", "n_repeated", "spans"]
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find the words of documents that lie in passages other documents hold too.

    Takes ``doc_id`` and ``text``. Returns one row for each input row that
    shares a passage of ``PASSAGE_WORDS`` words or more, upper and lower case
    alike: ``doc_id``, ``n_repeated`` (words in such passages) and ``spans``
    (their disjoint word ranges ``start`` to ``end``). Repetitions within one
    text don't count. Null and shorter texts share nothing.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("text is not null")
    begun = _shared(keyed.select("text", "text_key").mapInArrow(_suffixes, _SUFFIX), "suffixes")
    places = begun.groupBy("text_key").agg(F.collect_set("at").alias("places"))

    copies = keyed.groupBy("text_key").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"))
    one = keyed.join(copies.withColumnRenamed("text_key", "key"), (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("low")))
    texts = one.select("text_key", "text").join(places, "text_key").dropDuplicates(["text_key"])
    passages = _shared(texts.mapInArrow(_passages, _SUFFIX), "passages")
    matches = passages.select("text_key", F.col("at").alias("start"), (F.col("at") + PASSAGE_WORDS).alias("end"))

    whole = F.size(F.split(F.trim(F.regexp_replace("text", r"[\x09-\x0D ]+", " ")), " "))
    copied = one.where("n > 1").select("text_key", F.lit(0).cast("long").alias("start"), whole.cast("long").alias("end"))
    matches = matches.unionByName(copied.where(F.col("end") >= PASSAGE_WORDS).distinct())
    ranges = matches.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    found = ranges.mapInArrow(_merged, "text_key bigint, n_repeated bigint, spans array<struct<start:bigint,end:bigint>>")
    return keyed.select("doc_id", "text_key").join(found, "text_key").select("doc_id", "n_repeated", "spans")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared passages of all documents."""
    return repeated_passages(table(spark, data_dir, "documents"))
