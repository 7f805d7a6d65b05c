"""Plain statements of what the text operators return, for small tables."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(pattern: re.Pattern, text: str | None) -> list[str]:
    return pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def near_duplicates(docs: list[tuple]) -> list[tuple]:
    """``doc_id``, set size and smallest id reachable, comparing all pairs."""
    sets = []
    for _, text in docs:
        w = words(SPACED, text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(docs):
        ids = [d for (d, _), g in zip(docs, group, strict=True) if g == group[i] and d is not None]
        out.append((doc_id, len(sets[i]), min(ids, default=None)))
    return out


def benchmark_hits(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(ALPHANUMERIC, text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    out = []
    for doc_id, text in docs:
        w, hit, named = words(ALPHANUMERIC, text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    named |= windows[tuple(w[i : i + size])]
        ids = ",".join(sorted(str(x) for x in named if x is not None))
        flagged = bool(hit) and 20 * len(hit) >= len(w)
        out.append((doc_id, len(w), len(hit), hashlib.sha256(ids.encode()).hexdigest(), flagged))
    return out


def repeated_words(docs: list[tuple], size: int) -> list[tuple]:
    """``doc_id`` and the number of words in runs of ``size`` words that another document holds."""
    held = [words(SPACED, text) for _, text in docs]
    grams = [{tuple(w[i : i + size]) for i in range(len(w) - size + 1)} for w in held]
    out = []
    for i, (doc_id, _) in enumerate(docs):
        others = set().union(*(g for j, g in enumerate(grams) if j != i))
        hit = {k for n in range(len(held[i]) - size + 1) if tuple(held[i][n : n + size]) in others for k in range(n, n + size)}
        if hit:
            out.append((doc_id, len(hit)))
    return out
