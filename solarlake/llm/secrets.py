"""Secrets in documents: candidates by pattern, false positives removed by a random forest."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarlake.llm.storage import staged

#: Long unbroken strings that hold a digit; most are no secrets.
CANDIDATE = re.compile(r"(?<![\w+/=.-])(?=[\w+/=.-]*[0-9])[A-Za-z0-9_+/=.-]{16,}", re.ASCII)
#: Values assigned to, or quoted after, a word for a secret, whatever their length and characters.
ASSIGNED = re.compile(
    r"(?:passw|passphrase|pwd|secret|token|key|credential|auth)[\w-]*[\"'\]]*"
    r"(?:\s*(?:=>|:=|={1,3}|:|>)\s*|\s+(?:(?:is|was)\s+)?(?=[\"'`]))"
    r"(?:\"((?:\\.|[^\"\\\n])+)\"|'((?:\\.|[^'\\\n])+)'|`([^`\n]+)`|(?![\"'`]{2})[\"'`]?([^\s\"'`<][^\s<]*))",
    re.IGNORECASE,
)
#: The password in ``user:password@host``, with or without a scheme before it.
IN_URL = re.compile(r"(?:://|(?<![^\s\"'=(<]))[^\s:/?#@\"'=(<]*:([^\s/?#]+)@(?=[\w\[])")
#: Labelled findings that the forest and its word statistics are fitted on, at most.
MOST_LABELS = 20_000
CONTEXT = 60
TREES, DEPTH = 40, 8
#: Words beside a finding, or in a document's path, that speak for or against it.
_FOR = re.compile(r"secret|token|passw|pwd|api|key|auth|credential|bearer|private", re.IGNORECASE)
_AGAINST = re.compile(r"commit|revision|checksum|digest|sha\d*|md5|uuid|order|invoice|version|build|example|sample", re.IGNORECASE)
_TEST_PATH = re.compile(r"test|fixture|example|sample|doc", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]{3,}")
_ALPHABET = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz0123456789")}


class WordStatistics:
    """Character transitions and a dictionary, from the words around labelled findings."""

    def __init__(self, texts: list[str]) -> None:
        words = Counter(w.lower() for t in texts for w in _WORD.findall(t))
        self.dictionary = {w for w, n in words.items() if n > 1}
        counts = np.ones((len(_ALPHABET) + 1,) * 2)
        for word, n in words.items():
            codes = self._codes(word)
            np.add.at(counts, (codes[:-1], codes[1:]), n)
        self.transitions = np.log(counts / counts.sum(axis=1, keepdims=True))

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.array([_ALPHABET.get(c, len(_ALPHABET)) for c in text.lower()])

    def features(self, value: str, before: str, after: str, path: str | None) -> list[float]:
        """Length, character shares and transitions, dictionary coverage, path and neighbours."""
        codes, n = self._codes(value), len(value)
        covered = sum(len(w) for w in _WORD.findall(value) if w.lower() in self.dictionary)
        near = before[-24:]
        return [
            float(n),
            sum(c.isdigit() for c in value) / n,
            sum(c.isupper() for c in value) / n,
            len(set(value)) / n,
            sum(not c.isalnum() for c in value) / n,
            float(self.transitions[codes[:-1], codes[1:]].mean()) if n > 1 else 0.0,
            covered / n,
            float(bool(_TEST_PATH.search(path or ""))),
            float(bool(_FOR.search(near))),
            float(bool(_AGAINST.search(near))),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))),
            float(after[:1] in ("'", '"')),
            float(after[:1] == "@"),
            float(any(c.isspace() for c in value)),
        ]


def candidates(text: str | None) -> Iterator[tuple[int, str, str, str]]:
    """Start, value and surroundings of each candidate in a whole text.

    A long string within an unbroken assigned value is no candidate of its own.
    """
    text = text or ""
    spans = {found.span(1) for found in IN_URL.finditer(text)}
    for found in ASSIGNED.finditer(text):
        a, b = found.span(found.lastindex)
        if found.lastindex == 4:
            if text[max(0, found.start() - 40) : found.start()].rpartition(" ")[2].count("?"):
                b = a + len(text[a:b].partition("&")[0])
            b = a + len(text[a:b].rstrip(",;\"'`"))
        if b > a:
            spans.add((a, b))
    whole = sorted(s for s in spans if not any(c.isspace() for c in text[s[0] : s[1]]))
    i, reach = 0, 0
    for found in CANDIDATE.finditer(text):
        while i < len(whole) and whole[i][0] <= found.start():
            reach = max(reach, whole[i][1])
            i += 1
        if found.end() > reach:
            spans.add(found.span())
    for a, b in sorted(spans):
        yield a, text[a:b], text[max(0, a - CONTEXT) : a], text[b : b + CONTEXT]


def _described(docs: DataFrame, statistics: WordStatistics) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(statistics)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, values, features = [], [], [], []
            columns = zip(batch.column("text").to_pylist(), batch.column("path").to_pylist(), strict=True)
            for i, (text, path) in enumerate(columns):
                for start, value, before, after in candidates(text):
                    rows.append(i)
                    starts.append(start)
                    values.append(value)
                    features.append(shared.value.features(value, before, after, path))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(pa.array(rows, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(values, pa.string()),
                    pa.array(features, pa.list_(pa.float64())),
                ],
                ["row", "start", "value", "features"],
            )

    kind = docs.schema["row"].dataType.simpleString()
    found = docs.select("row", "text", "path").mapInArrow(describe, f"row {kind}, start bigint, value string, features array<double>")
    return found.withColumn("features", array_to_vector("features"))


def fit_forest(labelled: DataFrame) -> tuple[WordStatistics, RandomForestClassificationModel]:
    """Fit on labelled findings: ``text`` around a finding, ``path``, and ``is_secret`` (0 or 1).

    Every candidate in such a text has its label. Of more than ``MOST_LABELS``
    rows, a fixed sample by hash is used.
    """
    sample = labelled.where("text is not null and is_secret is not null")
    sample = staged(sample.orderBy(F.xxhash64("text")).limit(MOST_LABELS).select("text", "path", F.col("is_secret").alias("row")), "labels")
    statistics = WordStatistics([r.text for r in sample.select("text").toLocalIterator()])
    rows = staged(_described(sample, statistics).withColumn("label", F.col("row").cast("double")), "features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, featureSubsetStrategy="sqrt")
    return statistics, forest.fit(rows)


def secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Find the secrets in whole texts.

    Takes ``doc_id``, ``text`` and ``source`` (read as the path). Returns a row
    for each finding that the forest takes for a secret: ``doc_id``, ``start``
    (its first character), ``value`` and ``probability``. A null text has none.
    """
    statistics, model = fit_forest(labelled)
    found = _described(docs.select(F.col("doc_id").alias("row"), "text", F.col("source").alias("path")), statistics)
    chance = vector_to_array("probability")[1].alias("probability")
    return model.transform(found).where("prediction = 1").select(F.col("row").alias("doc_id"), "start", "value", chance)
