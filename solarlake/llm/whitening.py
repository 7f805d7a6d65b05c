"""Whiten embeddings along the directions in which a collection varies most.

Rows of the centred data are reduced block by block to one triangular factor,
which has the data's covariance. That factor is brought to bidiagonal form,
whose singular values the shifted quotient-difference algorithm finds to high
relative accuracy. Each direction is then read off a factorisation that runs from
both ends and meets where the direction has its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarlake.llm.storage import staged, table

#: Entries become whole multiples of one part in this many.
SCALE = 256
COMPONENTS = 4
#: Whole entries from here on can't be summed exactly and count as not finite.
_TOO_LARGE = 1 << 40
#: Triangular factors that one task merges.
MERGED = 32
_EPS = np.finfo(float).eps


def householder(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The unit vector ``v`` and the value ``a`` with ``x - 2 v (v x) = (a, 0, ..., 0)``."""
    size = float(np.linalg.norm(x))
    a = -size if x[0] > 0 else size
    v = x.copy()
    v[0] -= a
    length = float(np.linalg.norm(v))
    return (v / length if length else v), a


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reduce a square matrix to an upper bidiagonal one by reflections.

    Returns its diagonal, what stands above it, and the orthogonal matrix that
    turns its right singular vectors into those of ``r``.
    """
    r, n = r.copy(), len(r)
    right = np.eye(n)
    for k in range(n):
        v, a = householder(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        r[k, k] = a
        if k < n - 1:
            v, a = householder(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
            r[k, k + 1] = a
    return np.diag(r).copy(), np.diag(r, 1).copy(), right


def _shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One quotient-difference step; None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e, d, inverses = [], [], q[0] - shift, 0.0
    for k, off in enumerate(e):
        if d < 0:
            return None
        inverses += 1 / d if d else np.inf
        total = d + off
        new_q.append(total)
        ratio = q[k + 1] / total if total else 0.0
        new_e.append(off * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, 1 / (inverses + (1 / d if d else np.inf))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squared singular values of an upper bidiagonal matrix without zeros above its diagonal.

    Each step moves all eigenvalues down by a shift near the smallest and lets it
    settle at the end, where it is split off. A shift that proves too large is
    replaced by a lower bound, and steps without one always succeed.
    """
    out: list[float] = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        bound = 0.0
        while len(q) > 1:
            cut = next((k for k in reversed(range(len(e))) if e[k] <= _EPS**2 * q[k] or e[k] <= _EPS * (moved + q[k + 1]) * _EPS), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], moved))
                q, e, bound = q[cut + 1 :], e[cut + 1 :], 0.0
                continue
            # The smaller eigenvalue of the last two rows.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
            guess = c - b / ((a - c) / 2 + np.copysign(np.hypot((a - c) / 2, np.sqrt(b)), a - c)) if b else c
            for shift in (guess * (1 - 4 * _EPS), bound * (1 - 1e-8), 0.0):
                if shift >= 0 and (step := _shifted_step(q, e, shift)):
                    q, e, least = step
                    # Without a shift the step bounds the smallest eigenvalue from below.
                    bound = least if shift == 0.0 else 0.0
                    moved += shift
                    break
        out.append(q[0] + moved)
    return sorted(out, reverse=True)


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of an upper bidiagonal matrix for a squared singular value.

    Factors the shifted matrix from the top and from the bottom, and joins both
    at the row with the smallest remainder.
    """
    n, squares, above_squares = len(diagonal), diagonal**2, above**2
    tiny = max(_EPS**2 * value, np.finfo(float).tiny)
    from_top, from_bottom = np.full(n, -value), np.full(n, squares[-1] - value)
    low, high = np.empty(n - 1), np.empty(n - 1)
    for k in range(n - 1):
        pivot = squares[k] + from_top[k] or tiny
        low[k] = diagonal[k] * above[k] / pivot
        from_top[k + 1] = above_squares[k] / pivot * from_top[k] - value
    for k in reversed(range(n - 1)):
        pivot = above_squares[k] + from_bottom[k + 1] or tiny
        high[k] = diagonal[k] * above[k] / pivot
        from_bottom[k] = squares[k] / pivot * from_bottom[k + 1] - value
    twist = int(np.argmin(np.abs(from_top + from_bottom + value)))
    z = np.zeros(n)
    z[twist] = 1.0
    for k in reversed(range(twist)):
        z[k] = -low[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -high[k] * z[k]
    return z / np.linalg.norm(z)


def directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``r`` and their right singular vectors as columns.

    Values that rounding can't tell from zero are left out.
    """
    diagonal, above, right = bidiagonal(r)
    size = max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    cuts = [0, *(np.flatnonzero(np.abs(above) <= _EPS * size) + 1).tolist(), len(diagonal)]
    found = []
    for start, stop in zip(cuts, cuts[1:], strict=False):
        held = diagonal[start:stop], above[start : stop - 1]
        found += [(value, start, held) for value in squared_singular_values(*held)[:most]]
    found = sorted(found, key=lambda f: -f[0])[:most]
    values, vectors = [], np.zeros((len(r), 0))
    for value, start, held in found:
        if value <= (len(r) * _EPS * size) ** 2:
            break
        v = np.zeros(len(r))
        v[start : start + len(held[0])] = twisted_vector(*held, value)
        v = right @ v
        # Directions of nearly equal values are only determined together.
        for _ in range(2):
            v -= vectors @ (vectors.T @ v)
            v /= np.linalg.norm(v)
        vectors = np.column_stack([vectors, v])
        values.append(value)
    return np.array(values), vectors


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the entries of ``embedding`` as whole numbers, for vectors with finite entries only.

    A vector that is shorter than the longest gets zeros at its end.
    """
    entry = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double") * SCALE) < _TOO_LARGE), F.lit(False))
    )
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x")
    rows = staged(vectors.where(entry).select("vec_id", whole), "scaled-vectors")
    short, long = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if short == long:
        return rows
    return rows.select("vec_id", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(long) - F.size("x"))).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def column_sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """The number of rows of ``x`` and the exact sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(0, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                n, sums = n + batch.num_rows, _matrix(batch.column("x")).sum(axis=0) + (sums if n else 0)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums.tolist()], pa.list_(pa.int64()))], ["n", "sums"])

    parts = staged(fit.select("x").mapInArrow(add, "n bigint, sums array<bigint>"), "sums")
    columns = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    return parts.agg(F.sum("n")).first()[0] or 0, np.array([c.total for c in columns], dtype=np.int64)


def triangular_factor(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """A square matrix ``r`` for which ``r.T @ r / n`` is the covariance of ``x``.

    Every task reduces its centred rows to one triangle, and triangles are merged
    in groups of ``MERGED`` until one group is left.
    """
    width = len(sums)

    def reduced(blocks: Iterator[np.ndarray]) -> pa.RecordBatch:
        r = np.zeros((0, width))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        part = TaskContext.get().partitionId()
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([r.tobytes()], pa.binary())], ["part", "r"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield reduced(_matrix(b.column("x")) - sums / n for b in batches if b.num_rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield reduced(np.frombuffer(r.as_py()).reshape(-1, width) for b in batches for r in b.column("r"))

    factors = staged(fit.select("x").mapInArrow(first, "part int, r binary"), "factors")
    while (count := factors.count()) > MERGED:
        dealt = factors.repartition(-(-count // MERGED), "part")
        factors = staged(dealt.mapInArrow(merge, "part int, r binary"), "factors")
    held = [np.frombuffer(f.r).reshape(-1, width) for f in factors.orderBy("part").collect()]
    return np.linalg.qr(np.vstack([*held, np.zeros((width, width))]), mode="r")


def whitened(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector along the main directions, scaled to variance one.

    Takes ``vec_id`` and ``embedding``. Directions are fitted to the distinct
    vectors of ``scaled_vectors``, so copies don't weigh more. Returns one row for
    each vector with finite entries and each of the ``most`` directions of largest
    variance: ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean in units of ``1 / n``; null
    beyond a long), ``whitened``, ``explained`` (the direction's share of all
    variance) and ``identity_error`` (how far the whitened covariance is from the
    identity). Directions without variance have no rows, so equal vectors, a
    single one or an empty table give an empty result.
    """
    rows = scaled_vectors(vectors)
    fit = staged(rows.select("x").distinct(), "distinct-vectors")
    n, sums = column_sums(fit)
    values, axes, shares, error = np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0), 0.0
    if len(sums):
        r = triangular_factor(fit, n, sums)
        values, axes = directions(r, most)
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))])
        shares = values / (r**2).sum()
        image = r @ axes / np.sqrt(values)
        error = float(np.abs(image.T @ image - np.eye(len(values))).max(initial=0.0))
    scale, k = np.sqrt(values / max(n, 1)), len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch.column("x"))
            away = x - sums / n
            # Whole numbers wrap around, so the sum is exact whenever it fits.
            squares, size = ((x * n - sums) ** 2).sum(axis=1), ((away * n) ** 2).sum(axis=1)
            deviation = pa.array(squares, mask=size >= 2.0**63)
            each = np.repeat(np.arange(batch.num_rows), k)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(each), n, dtype=np.int64)),
                deviation.take(pa.array(each)),
                pa.array((away @ axes / scale).ravel()),
                pa.array(np.tile(shares, batch.num_rows)),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = rows.schema["vec_id"].dataType.simpleString()
    fields = f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    names = [f.split()[0] for f in fields.split(", ")]
    return rows.mapInArrow(project, fields)


def run_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings."""
    return whitened(table(spark, data_dir, "embeddings"))
