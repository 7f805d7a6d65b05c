"""Benchmark passages in training documents, found with a suffix automaton.

The automaton holds every run of words of the test items. A document's words
stream through it, and at each word it knows the longest run ending there that
some item contains.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.llm.storage import computed, staged, table
from solarlake.llm.words import ALPHANUMERIC, hash_words, text_pieces

WINDOW_WORDS = 13
#: A document is contaminated if at least one in so many of its words is hit.
COVERAGE = 20
#: Bytes of item text in one automaton; more items take further passes.
BLOCK_BYTES = 4 << 20
#: The automaton this Python process built last, by the name of its scan.
_built: dict[str, ItemAutomaton] = {}


class ItemAutomaton:
    """A generalised suffix automaton over the words of test items.

    An item's windows are its runs of ``WINDOW_WORDS`` words, or the whole item
    if it has fewer.
    """

    def __init__(self, items: list[tuple[str | None, str]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        hashed = []
        for _, _, data, rows in text_pieces(pa.array([text for _, text in items], pa.large_string())):
            words = hash_words(data, rows, ALPHANUMERIC)
            hashed += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.vocabulary = np.unique(np.concatenate(hashed)) if hashed else np.zeros(0, np.uint64)
        texts = [np.searchsorted(self.vocabulary, h).tolist() for h in hashed]
        self.shortest = min((min(len(t), WINDOW_WORDS) for t in texts if t), default=WINDOW_WORDS)
        for text in texts:
            last = 0
            for word in text:
                last = self._extend(last, word)
        #: By state and window length: the items with that window.
        self.windows: dict[int, dict[int, set[str | None]]] = defaultdict(lambda: defaultdict(set))
        for (item, _), text in zip(items, texts, strict=True):
            size, state = min(len(text), WINDOW_WORDS), 0
            for i, word in enumerate(text):
                state = self.next[state][word]
                if i + 1 >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows[state][size].add(item)
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _state(self, length: int, copied: int | None = None) -> int:
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.link.append(0 if copied is None else self.link[copied])
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The target of ``word`` from ``state``, cloned if it also stands for longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, target)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = self._split(last, word) if last >= 0 else 0
        return new

    def hits(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set[str | None]]:
        """The word spans of windows that occur in a document, and their items."""
        spans, items = [], set()
        if len(words) < self.shortest or not len(self.vocabulary):
            return spans, items
        ids = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[ids] == words, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            if b - a < self.shortest:
                continue
            state = matched = 0
            for i, word in enumerate(ids[a:b].tolist(), int(a) + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                state = self.next[state].get(word, 0)
                matched = matched + 1 if state else 0
                found = self.nearest[state]
                while found > 0:
                    for size, named in self.windows[found].items():
                        if size <= matched:
                            spans.append((i - size, i))
                            items |= named
                    found = self.nearest[self.link[found]]
        return spans, items


def _automaton(name: str, shared: Broadcast) -> ItemAutomaton:
    """The automaton of a scan, built once in each Python process."""
    if name not in _built:
        _built.clear()
        _built[name] = ItemAutomaton(shared.value)
    return _built[name]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Disjoint spans in order, as a flat list of starts and ends."""
    flat: list[int] = []
    for a, b in sorted(spans):
        if flat and a <= flat[-1]:
            flat[-1] = max(flat[-1], b)
        else:
            flat += [a, b]
    return flat


def _scan(docs: DataFrame, keep: list[str], block: list[tuple[str | None, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    name = uuid.uuid4().hex

    def compute(texts: pa.Array) -> list[pa.Array]:
        sizes, spans, items = [], [], []
        automaton = _automaton(name, shared)
        for _, _, data, rows in text_pieces(texts):
            words = hash_words(data, rows, ALPHANUMERIC)
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                found, named = automaton.hits(words.hashes[a:b])
                sizes.append(b - a)
                spans.append(_merged(found))
                items.append(sorted(named - {None}))
        return [pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))]

    return computed(docs, "text", keep, compute, "n_words bigint, spans array<int>, items array<string>")


def _united(spans: list[int] | None, more: list[int] | None) -> list[int]:
    both = [*(spans or []), *(more or [])]
    return _merged(list(zip(both[::2], both[1::2], strict=True)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """Mark the words of documents that lie in a window of a benchmark item.

    Returns, for every row, ``row`` (a struct of the columns ``keep``),
    ``n_words``, ``spans`` (disjoint word spans that are hit, as a flat list of
    starts and ends), ``items`` (distinct ids of the items whose windows occur,
    sorted), ``n_hit`` and ``contaminated``. A null text has no words. Items
    without words match nothing; items without an id hit words but are not
    named; an item given twice is named once.

    Items are broadcast in blocks of about ``BLOCK_BYTES``; each further block
    takes another pass over the documents.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    unite = F.udf(_united, "array<int>")
    found = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k) if blocks > 1 else items
        block = [tuple(r) for r in part.collect()]
        if found is None:
            found = _scan(docs, keep if blocks == 1 else sorted({*keep, "text"}), block)
            continue
        before = staged(found, "hits").select(
            F.col("row.text").alias("text"), "row", F.col("spans").alias("s"), F.col("items").alias("i")
        )
        found = _scan(before, ["row", "s", "i"], block).select(
            "row.row", "n_words", unite("row.s", "spans").alias("spans"), F.array_union("row.i", "items").alias("items")
        )
    hit = F.aggregate(
        F.sequence(F.lit(0), F.size("spans")), F.lit(0).cast("long"),
        lambda total, i: total + F.coalesce(F.get("spans", i) * F.when(i % 2 == 0, -1).otherwise(1), F.lit(0)),
    )
    n_hit = F.when(F.size("spans") == 0, F.lit(0).cast("long")).otherwise(hit)
    return found.withColumn("items", F.array_sort("items")).withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (COVERAGE * F.col("n_hit") >= F.col("n_words"))
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop contaminated documents; all others stay as they are."""
    found = benchmark_hits(docs, benchmark, docs.columns)
    return found.where("not contaminated").select("row.*").select(*docs.columns)


def run_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document."""
    found = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )
