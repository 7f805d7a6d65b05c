"""Token counts of documents, kept in a cache by content digest.

Counts are stored under the digests of a text and of the tokenizer file, so a
text is encoded once however many documents hold it and however often the
count is asked for.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from solarlake.llm.storage import shared_dir, table

MOST_TOKENS = 512
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte-level tokenizers split text before merging bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHE_FIELDS = "digest string, tokenizer string, n_tokens bigint"
#: The counter this Python process built last, by the digest of its tokenizer file.
_built: dict[str, Callable[[list[str]], list[int]]] = {}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, inverted.

    Printable bytes stand for themselves; the others take letters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def counter(definition: str) -> Callable[[list[str]], list[int]]:
    """A function that counts tokens as ``tokenizers`` does by default, without added special tokens.

    Plain byte-level BPE files are read into ``tiktoken``, which gives the same
    tokens several times faster.
    """
    parts = json.loads(definition)
    split, specials = parts.get("pre_tokenizer") or {}, parts.get("added_tokens") or []
    plain = (
        parts["model"].get("type") == "BPE"
        and not parts["model"].get("ignore_merges")
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not parts.get("normalizer")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in specials)
    )
    if not plain:
        return _library_counter(definition)
    letters, named = _byte_letters(), {t["content"]: t["id"] for t in specials}
    ranks = {bytes(letters[c] for c in word): i for word, i in parts["model"]["vocab"].items() if word not in named}
    encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=named)

    def count(text: str) -> int:
        try:
            return len(encoding.encode(text, allowed_special="all"))
        except ValueError:
            # Its pattern gives up on runs of about a million blanks.
            return _library_counter(definition)([text])[0]

    return lambda texts: [count(t) for t in texts]


@lru_cache(maxsize=1)
def _library_counter(definition: str) -> Callable[[list[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _counter(name: str, shared: Broadcast) -> Callable[[list[str]], list[int]]:
    if name not in _built:
        _built.clear()
        _built[name] = counter(shared.value)
    return _built[name]


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Count the tokens of whole texts and add new counts to the cache.

    Takes ``doc_id`` and ``text`` (null counts as empty). ``tokenizer_path`` is a
    ``tokenizers`` JSON file that the Spark driver can read; ``cache_path`` is a
    Parquet folder, made on first use, that all executors share. Returns a row
    per input row: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    The content digest leaves case and white space alone, because tokens depend
    on them.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    name = hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.md5(text.cast("binary")).alias("digest"))
    distinct = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    spark.createDataFrame([], _CACHE_FIELDS).write.mode("append").parquet(cache_path)
    stored = spark.read.schema(_CACHE_FIELDS).parquet(cache_path).where(F.col("tokenizer") == name)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(name, shared)
        for batch in batches:
            n = count(batch.column("text").to_pylist())
            names = pa.array([name] * len(n), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), names, pa.array(n, pa.int64())], ["digest", "tokenizer", "n_tokens"])

    missing = distinct.join(stored, "digest", "left_anti").select("digest", "text")
    missing.mapInArrow(encode, _CACHE_FIELDS).write.mode("append").parquet(cache_path)
    counts = spark.read.schema(_CACHE_FIELDS).parquet(cache_path).where(F.col("tokenizer") == name)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    light = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return light.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MOST_TOKENS).alias("over_limit"))


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with a cache of their own in the shared folder."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    return token_counts(table(spark, data_dir, "documents"), path, f"{shared_dir(spark)}/token-counts-{uuid.uuid4().hex}")
