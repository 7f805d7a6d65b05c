"""Spelling variants, compared with every pair of a small vocabulary; all words are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from solarlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def groups(n: dict[str, int]) -> set[tuple]:
    form, near = {}, {}
    for word in n:
        others = [o for o in n if one_edit(word, o)]
        near[word] = len(others)
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None
    out = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, n[word], near[word], form[word], n.get(form[word]), root))
    return out


@pytest.mark.parametrize("block_rows", [spelling.BLOCK_ROWS, 100])
def test_groups_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(spelling, "BLOCK_ROWS", block_rows)
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.choice([5, 6, 7]))) for _ in range(400)}
    # One beginning that holds a third of all words, and words of very different lengths.
    words |= {"common" + "".join(draw.choices("xyz", k=5)) for _ in range(200)} | {"a" * k for k in (300, 301, 2000)}
    n = {w: draw.choice([3, 4, 9, 30, 200]) for w in sorted(words)}
    got = spelling.spelling_groups(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert len(got) == len(n) and set(map(tuple, got)) == groups(n)


def test_vocabulary_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_HELD_WORDS", 50)
    draw = random.Random(6)
    known = ["".join(draw.choices("abcÀéß", k=draw.randint(3, 9))) for _ in range(80)]
    texts = [" ".join(draw.choices(known, k=draw.choice([1, 30, 500]))) for _ in range(60)]
    texts += [None, "", "12 <>", "WORDS,words;WordsĀwords", "x" * 100_000, "x" * 100_000, "x" * 100_000]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    want: Counter[str] = Counter()
    for doc_id, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for run in re.findall("[a-zÀ-ÿ]+", lower):
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            want[run] += len(run) >= 5
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n int")
    got = spelling.vocabulary(docs).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if n >= 3} and len({r.word for r in got}) == len(got)


def test_empty_tables_have_no_words(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_groups(spelling.vocabulary(docs)).collect() == []
