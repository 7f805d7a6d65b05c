"""Group spelling variants of a corpus vocabulary under their common form.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Such words agree before the change or behind it, so each word
is sought among the words that share its first half, in a sorted list, and among
those that share its second half, in the same list written backwards. A search
walks down the list and keeps one row of the edit matrix for each character. The
next word reuses the rows of the prefix that both have, and once a row exceeds
one edit, all words with that prefix are skipped.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.llm.storage import staged, table

SHORTEST = 5
LEAST_COUNT = 3
#: One run in this many loses a character, chosen by a checksum of document and run.
THINNED = 97
#: Entries of the sorted list that one task searches.
BLOCK_ROWS = 50_000
#: Marks entries that are written backwards; no word holds it.
BACKWARDS = "<"
_RUNS = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")
_HELD_WORDS = 300_000
_LAST = "\U0010ffff"


def thinned(run: str, seed: int) -> str:
    """The run, without one character where its checksum, continued from ``seed``, says so."""
    h = zlib.crc32(run.encode(), seed)
    if h % THINNED:
        return run
    at = h % len(run)
    return run[:at] + run[at + 1 :]


def vocabulary(docs: DataFrame) -> DataFrame:
    """Count the words of all texts: ``word`` and ``n``.

    Takes ``doc_id`` and ``text``. Words are maximal runs of Latin letters with
    A-Z in lower case, thinned by ``thinned``, of at least ``SHORTEST``
    characters that occur ``LEAST_COUNT`` times or more. Null texts have no
    words; a null id counts as an empty one, and repeated rows count again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("id"), batch.column("text"), strict=True):
                seed = zlib.crc32(f"{doc_id.as_py() or ''}:".encode())
                # Lower-casing bytes changes A-Z alone.
                runs = _RUNS.findall((text.as_py() or "").encode().lower().decode())
                for run, n in Counter(runs).items():
                    word = thinned(run, seed)
                    if len(word) >= SHORTEST:
                        held[word] += n
                if len(held) > _HELD_WORDS:
                    yield flushed()
        yield flushed()

    rows = docs.select(F.col("doc_id").cast("string").alias("id"), "text")
    counts = rows.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


class SortedList:
    """A sorted list of distinct entries with what a search needs to reuse and to skip."""

    def __init__(self, entries: list[str]) -> None:
        self.entries = entries
        self.starts, self.codes = _coded(entries)
        self.sizes = np.diff(self.starts)
        #: Characters that an entry shares with the one before it; -1 ends the list.
        self.shared = np.array([0, *map(_common, entries, entries[1:]), -1][: len(entries)] + [-1], dtype=np.int64)
        #: The next entry that shares fewer characters with its predecessor.
        self.after = np.full(len(entries) + 1, len(entries), dtype=np.int64)
        open_entries: list[int] = []
        for i, shared in enumerate(self.shared.tolist()):
            while open_entries and self.shared[open_entries[-1]] > shared:
                self.after[open_entries.pop()] = i
            open_entries.append(i)

    def one_edit_away(self, asked: list[str], heads: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in ``asked`` and in the list that differ by exactly one edit.

        Only entries that share the first ``heads[i]`` characters of
        ``asked[i]`` are compared. All searches advance together, each by one
        row of its edit matrix. A row holds three cells around the diagonal,
        since others are over one edit, with all larger values written as 2.
        """
        low = np.array([bisect_left(self.entries, q[:h]) for q, h in zip(asked, heads, strict=True)], dtype=np.int64)
        high = np.array([bisect_right(self.entries, q[:h] + _LAST) for q, h in zip(asked, heads, strict=True)], dtype=np.int64)
        starts, codes = _coded(asked)
        sizes = np.diff(starts)
        rows = np.full((len(codes) + 2 * len(asked) + 2, 3), 2, dtype=np.int8)
        first_row = starts[:-1] + 2 * np.arange(len(asked))
        depth, at = np.array(heads, dtype=np.int64), low.copy()
        rows[first_row + depth] = (1, 0, 1)
        live = np.flatnonzero(high > low)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(live):
            i, entry = depth[live], at[live]
            at_end = i == self.sizes[entry]
            ended, ended_entry = live[at_end], entry[at_end]
            if len(ended):
                cell = sizes[ended] - self.sizes[ended_entry] + 1
                inside = (cell >= 0) & (cell <= 2)
                hit = inside & (rows[first_row[ended] + i[at_end], np.clip(cell, 0, 2)] == 1)
                found.append((ended[hit], ended_entry[hit]))
                at[ended] = ended_entry + 1
                depth[ended] = np.minimum(self.shared[ended_entry + 1], i[at_end])
            going, entry, i = live[~at_end], entry[~at_end], i[~at_end]
            if len(going):
                char = self.codes[self.starts[entry] + i]
                before, on, behind = rows[first_row[going] + i].T
                q = starts[going] + i
                size = sizes[going]
                new_before = np.minimum(before + _differs(codes, q - 1, char, (i > 0) & (i <= size)), on + 1)
                new_on = np.minimum(np.minimum(on + _differs(codes, q, char, i < size), behind + 1), new_before + 1)
                new_behind = np.minimum(behind + _differs(codes, q + 1, char, i + 1 < size), new_on + 1)
                row = np.minimum(np.stack([new_before, new_on, new_behind], axis=1), 2)
                dead = row.min(axis=1) > 1
                alive = going[~dead]
                rows[first_row[alive] + i[~dead] + 1] = row[~dead]
                depth[alive] += 1
                skipped, prefix, entry = going[dead], i[dead] + 1, entry[dead] + 1
                while (within := self.shared[entry] >= prefix).any():
                    entry[within] = self.after[entry[within]]
                at[skipped], depth[skipped] = entry, self.shared[entry]
            live = live[at[live] < high[live]]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _coded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts in the code points of all words, and these."""
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) for w in words], out=starts[1:])
    return starts, np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)


def _common(a: str, b: str) -> int:
    size = min(len(a), len(b))
    return next((i for i in range(size) if a[i] != b[i]), size)


def _differs(codes: np.ndarray, places: np.ndarray, char: np.ndarray, inside: np.ndarray) -> np.ndarray:
    return (~inside | (codes[np.clip(places, 0, len(codes) - 1)] != char)).astype(np.int8)


def _may_hold(prefix: str, asked: str) -> bool:
    """Whether words that start with ``prefix`` can be within one edit of ``asked``."""
    same = _common(prefix, asked)
    rest = prefix[same + 1 :]
    return same == len(prefix) or any(asked[k:].startswith(r) for k, r in ((same + 1, rest), (same, rest), (same + 1, prefix[same:])))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one edit, each in both directions.

    Takes distinct ``word`` (two characters or more, without ``<``) and ``n``.
    Returns ``word``, ``n``, ``near`` and ``near_n``. The list is cut into blocks
    of about ``BLOCK_ROWS`` entries. A word is sought in every block that its
    half reaches into, except those whose common prefix rules it out, so no task
    holds all words with a frequent beginning.
    """
    spark = words.sparkSession
    half = F.floor(F.length("word") / 2).cast("int")
    forwards = F.struct(F.col("word").alias("entry"), half.alias("head"))
    backwards = F.struct(
        F.concat(F.lit(BACKWARDS), F.reverse("word")).alias("entry"), (F.length("word") - half + 1).alias("head")
    )
    entries = words.select(F.explode(F.array(forwards, backwards)).alias("e"), "n").select("e.*", "n")
    blocks = 2 * words.count() // BLOCK_ROWS + 1
    in_order = entries.repartitionByRange(blocks, "entry").withColumn("block", F.spark_partition_id())
    listed = staged(in_order, "word-list")
    edges = listed.groupBy("block").agg(F.min("entry").alias("first"), F.max("entry").alias("last")).orderBy("first").collect()
    firsts = [e["first"] for e in edges]
    ranges = [(e["block"], e["first"][: _common(e["first"], e["last"])]) for e in edges]

    def addressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = [], []
            for i, (entry, head) in enumerate(zip(batch.column("entry").to_pylist(), batch.column("head").to_pylist(), strict=True)):
                low = max(bisect_right(firsts, entry[:head]) - 1, 0)
                high = bisect_right(firsts, entry[:head] + _LAST)
                for block, prefix in ranges[low:high]:
                    if high - low == 1 or _may_hold(prefix, entry):
                        rows.append(i)
                        places.append(block)
            asked = batch.select(["entry", "head", "n"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*asked.columns, pa.array(places, pa.int32())], ["entry", "head", "n", "block"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        order = sorted(zip(held.column("entry").to_pylist(), held.column("n").to_pylist(), strict=True))
        entries, counts = [e for e, _ in order], [n for _, n in order]
        questions, heads, own = (asked.column(c).to_pylist() for c in ("entry", "head", "n"))
        out: list[tuple[str, int, str, int]] = []
        for i, k in zip(*(a.tolist() for a in SortedList(entries).one_edit_away(questions, heads)), strict=True):
            word, near = _read(questions[i]), _read(entries[k])
            half = len(word) // 2
            # Pairs that share the first half were found forwards.
            if questions[i][0] != BACKWARDS or near[:half] != word[:half]:
                out.append((word, own[i], near, counts[k]))
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        return pa.table({c: pa.array(v, t) for c, v, t in zip(_PAIR, columns, _PAIR.values(), strict=True)})

    questions = listed.select("entry", "head", "n").mapInArrow(addressed, "entry string, head int, n bigint, block int")
    pairs = questions.groupBy("block").cogroup(listed.groupBy("block"))
    return pairs.applyInArrow(search, "word string, n bigint, near string, near_n bigint")


_PAIR = {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}


def _read(entry: str) -> str:
    return entry[:0:-1] if entry[0] == BACKWARDS else entry


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a form has none; returns ``word`` and ``root``.

    Each step doubles the distance, so the steps grow with the logarithm of the
    longest chain. Chains must end.
    """
    found = staged(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not found.where("moved").isEmpty():
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = found.join(further, "root", "left")
        found = staged(step.select("word", F.coalesce("next", "root").alias("root"), F.expr("next is not null").alias("moved")), "forms")
    return found.select("word", "root")


def spelling_groups(words: DataFrame) -> DataFrame:
    """The common form of each word and the end of its chain of forms.

    Takes distinct ``word`` and ``n``. The form is the near word with the largest
    ``n``, the first by code point of several, if it is at least twice the
    word's own. Returns ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and
    ``root``; a word without a form is its own root. An empty table gives none.
    """
    words = staged(words.select("word", "n"), "vocabulary")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= 2 * F.col("n")
    near = near.select(
        "word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    near = staged(near, "near-words")
    out = words.join(near, "word", "left").join(last_forms(near.where("form is not null")), "word", "left")
    return out.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root")
    )


def run_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_groups(vocabulary(table(spark, data_dir, "documents"))).select("word", "form", "root", "n", "n_near", "form_n")
