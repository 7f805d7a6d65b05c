"""Operators on documents, compared with plain statements on small rows.

All texts, credentials included, are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from solarlake.llm import benchmark_overlap, language, mixing, near_text, repeated_passages, secrets, sharding, token_counts
from tests.llm import brute_force

FIELDS = "doc_id long, text string, lang string, source string, size int, row string"
VOCABULARY = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "ä", "un")]


def text(draw: random.Random, n: int) -> str:
    return " ".join(draw.choices(VOCABULARY, k=n))


def edited(draw: random.Random, source: str, changes: int) -> str:
    words = source.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd texts and repeated rows; two columns clash with results."""
    draw = random.Random(3)
    texts = [text(draw, draw.choice([1, 4, 5, 40, 120, 300])) for _ in range(30)]
    texts += [edited(draw, texts[i % 30], draw.choice([0, 1, 3, 8, 20])) for i in range(40)]
    passage = text(draw, 60)
    texts += [f"{text(draw, 70)} {passage} {text(draw, 70)}" for _ in range(4)]
    texts += [None, None, "", " \n", "12 34", "A", "a", text(draw, 30_000), texts[3].upper().replace("Ä", "ä")]
    out = [(i, t, draw.choice(["xx", "yy", None]), draw.choice(["a", "b", "", None]), 7, "r") for i, t in enumerate(texts)]
    return out + [out[5], (None, texts[4], "xx", "a", 7, "r"), (None, "only here", None, None, 7, "r")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, FIELDS)


def pairs(rows):
    return [(r[0], r[1]) for r in rows]


def test_near_duplicates(docs, rows):
    got = near_text.near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == Counter(brute_force.near_duplicates(pairs(rows)))


def test_one_document_of_each_near_duplicate_group_stays(docs, rows):
    kept = near_text.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    want = {c for _, n, c in brute_force.near_duplicates(pairs(rows)) if n and c is not None}
    got = [r.doc_id for r in kept.collect() if (r.text or "").strip() and r.doc_id is not None]
    assert sorted(got) == sorted(want)


def test_rows_of_every_band_are_not_broadcast(spark):
    sketch = "transform(sequence(1, 64), i -> smallint(i * (id % 20))) AS sketch"
    nodes = spark.range(40).selectExpr("id AS node", "5L AS n_shingles", sketch)
    met = near_text.shared_buckets(nodes)
    assert "BroadcastExchange" not in met._jdf.queryExecution().executedPlan().toString()
    assert met.count() == 40 * near_text.BANDS
    assert met.where("leads").count() == 20 * near_text.BANDS


def test_rows_of_rare_shingles_are_not_broadcast(spark):
    live = spark.range(6).selectExpr("id AS node", "id AS label", "20L AS n_shingles")
    sets = spark.range(6).selectExpr("id AS node", "transform(sequence(1, 20), i -> xxhash64(i, id div 2)) AS shingles")
    met = near_text.sharing_rare_shingles(live, sets)
    assert "BroadcastExchange" not in met._jdf.queryExecution().executedPlan().toString()
    assert {tuple(pair) for pair in met.collect()} == {(0, 1), (2, 3), (4, 5)}


def test_benchmark_hits(spark, docs, rows, monkeypatch):
    draw = random.Random(5)
    long = [r[1].split(" ") for r in rows if r[1] and len(r[1].split(" ")) > 100]
    items = [(i, " ".join(w[20 : 20 + n])) for i, (w, n) in enumerate(zip(long, (13, 12, 14, 40, 2, 30), strict=False))]
    items += [(90, None), (91, ""), (None, text(draw, 2)), (0, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = Counter(brute_force.benchmark_hits(pairs(rows), items))
    for size in (benchmark_overlap.BLOCK_BYTES, 300):
        monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", size)
        found = benchmark_overlap.benchmark_hits(docs, benchmark, ["doc_id"])
        digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
        assert Counter(map(tuple, found.select("row.doc_id", "n_words", "n_hit", digest, "contaminated").collect())) == want
    clean = benchmark_overlap.without_benchmark_text(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(n for r, n in want.items() if not r[-1])


def test_repeated_passages(docs, rows):
    got = repeated_passages.repeated_passages(docs).select("doc_id", "n_repeated").collect()
    assert Counter(map(tuple, got)) == Counter(brute_force.repeated_words(pairs(rows), repeated_passages.PASSAGE_WORDS))


def test_passages_around_a_more_common_part(spark):
    draw = random.Random(11)
    notice = text(draw, 45).split(" ")
    texts = [f"{text(draw, 30)} {' '.join(notice)} {text(draw, 30)}" for _ in range(40)]
    for _ in range(12):
        before, after = text(draw, 15), text(draw, 3)
        texts += [f"{text(draw, 30)} {before} {' '.join(notice)} {text(draw, 30)}" for _ in range(2)]
        texts += [f"{text(draw, 30)} {before[-12:]} {' '.join(notice[5:])} {after} {text(draw, 40)}" for _ in range(2)]
        texts += [f"{text(draw, 30)} {text(draw, 8)} {' '.join(notice)} {after} {text(draw, 9)}" for _ in range(2)]
    rows = list(enumerate(texts))
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = Counter(map(tuple, found.select("doc_id", "n_repeated").collect()))
    assert got == Counter(brute_force.repeated_words(rows, repeated_passages.PASSAGE_WORDS))


def test_equal_texts_share_a_shard(spark):
    """Many texts of 40 copies each, one that fills most of a shard, and one that exceeds two; all made up."""
    draw = random.Random(9)
    texts = [t for k in range(500) for t in [f"{k} {text(draw, 20)}"] * 40] + ["large " * 40] * 1500 + ["huge " * 40] * 15000
    docs = spark.createDataFrame([(i, t, "b", "k") for i, t in enumerate(texts)], "doc_id long, text string, before string, key string")
    got = sharding.sharded(docs, 8).toPandas()
    shards = got.groupby("text")["shard"].nunique()
    assert (shards[~shards.index.str.startswith("huge")] == 1).all()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(texts) and sizes.max() < 1.05 * sizes.mean() and len(sizes) == 8
    assert set(got["before"]) == {"b"} and set(got["key"]) == {"k"}
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_a_million_blanks_are_counted():
    definition = open(f"{os.environ['TOKENIZER_DIR']}/{token_counts.TOKENIZER_FILE}", encoding="utf-8").read()
    assert token_counts.counter(definition)([" " * 1_000_000 + "a", "a"]) == [1_000_000, 1]


def test_shards_are_even_gapless_and_keep_copies_together(docs, rows):
    got = sharding.sharded(docs, 3).collect()
    assert len(got) == len(rows)
    sizes, slots = Counter(), {}
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 1
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    biggest = max(len((r[1] or "").encode()) for r in rows)
    assert max(sizes.values()) <= max(biggest + 1, sum(sizes.values()) / 3 * 1.1)
    assert len({r.shard for r in got if r.text == rows[5][1]}) == 1


def test_mix_meets_targets_and_repeats_itself(spark):
    draw = random.Random(8)
    rows = [(i, text(draw, draw.randint(1, 60)), None, "abc"[i % 3], 0, "r") for i in range(3000)]
    docs = spark.createDataFrame(rows, FIELDS)
    got = mixing.copy_numbers(docs).collect()
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.copies <= mixing.MOST_REPEATS
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.copy_numbers(docs.repartition(5)).collect()))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in got)


def test_targets_stop_at_three_times_the_source():
    assert mixing.targets([100, 100, 10]) == [60.0, 120.0, 30.0]
    assert mixing.targets([]) == []


def test_odd_rows_are_mixed(docs, rows):
    assert mixing.copy_numbers(docs).count() == len(rows)


def test_language_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.run_identify(spark, sf01).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) > 0


def test_text_without_letters_has_no_language(docs):
    found = language.identify(docs, language.learn_profiles(docs), ["doc_id"]).select("row.doc_id", "lang_pred", "score")
    got = {r.doc_id: r for r in found.collect()}
    blank = [r.doc_id for r in docs.where("text is null or not text rlike '[a-zA-Z]'").collect()]
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in blank)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_token_counts_equal_the_library_and_are_cached(spark, docs, rows, scratch):
    import os

    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{token_counts.TOKENIZER_FILE}"
    odd = [(500, "it's <|endoftext|> 12   x\r\n\n  ý 漢字🙂", None, None, 0, "r")]
    docs = docs.unionByName(spark.createDataFrame(odd, FIELDS))
    tokenizer = Tokenizer.from_file(path)
    want = Counter((r[0], len(tokenizer.encode(r[1] or "", add_special_tokens=False))) for r in [*rows, *odd])
    for _ in range(2):
        got = token_counts.token_counts(docs, path, f"{scratch}/cache").select("doc_id", "n_tokens").collect()
        assert Counter(map(tuple, got)) == want
        assert spark.read.parquet(f"{scratch}/cache").count() == len({r[1] or "" for r in [*rows, *odd]})


def test_forest_tells_secrets_from_look_alikes(spark):
    draw = random.Random(4)

    def code(n: int) -> str:
        return "".join(draw.choices("0123456789abcdef", k=n))

    labelled = []
    for i in range(200):
        before, after = text(draw, 6), text(draw, 3)
        finding = f'token = "{code(40)}"' if i % 2 else f"commit {code(40)}"
        labelled.append((f"{before} {finding} {after}", "a", i % 2))
    secret, commit = code(40), code(40)
    docs = [(1, f'{text(draw, 9)} token = "{secret}" {text(draw, 9)}', "a"), (2, f"{text(draw, 9)} commit {commit} x", None), (3, None, "a")]
    found = secrets.secrets(
        spark.createDataFrame(docs, "doc_id long, text string, source string"),
        spark.createDataFrame(labelled, "text string, path string, is_secret int"),
    )
    assert [(r.doc_id, r.value) for r in found.collect()] == [(1, secret)]


def test_short_and_broken_secrets_are_candidates():
    # All credentials are made up for the test.
    cases = {
        'password = "hunter2x"': "hunter2x",
        "secret: correcthorse": "correcthorse",
        '{"api_key": "a!b@c$d&e:f"}': "a!b@c$d&e:f",
        "postgres://user:p@ss!1@host/db": "p@ss!1",
        "user:pass@host": "pass",
        "PWD=x": "x",
        'the password is "two words"': "two words",
        "https://a.example/?token=ab1&page=2": "ab1",
        "token = 0123456789abcdef!0123456789abcdef": "0123456789abcdef!0123456789abcdef",
    }
    assert {t: [c[1] for c in secrets.candidates(t)] for t in cases} == {t: [v] for t, v in cases.items()}
    assert not list(secrets.candidates('password = ""'))


def test_empty_tables_stay_empty(spark, docs):
    none = docs.where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_text.near_duplicates(none),
        near_text.without_near_duplicates(none),
        benchmark_overlap.without_benchmark_text(none, benchmark),
        repeated_passages.repeated_passages(none),
        sharding.sharded(none),
        mixing.mixed_documents(none),
        language.with_known_language(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
