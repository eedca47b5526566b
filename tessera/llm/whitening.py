"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Entries are rounded down to a grid, so sums and products of the vectors are
integers and Spark adds them up exactly, each different vector once. The scatter
matrix's characteristic polynomial is computed modulo many primes, by reduction to
Hessenberg form in parallel tasks, and put together by the Chinese remainder
theorem. All its roots are real, so the sign changes of the shifted polynomial
count the eigenvalues above any number; they are isolated and narrowed down far
beyond double precision. Inverse iteration in the null space of ``scatter -
eigenvalue`` gives the components, with exact residuals. Only the integers of one
matrix reach the driver, whatever the number of rows.

Defined results: rows whose vector is null, holds null or non-finite entries (or
ones too large for 64 bits on the grid), or isn't as long as most vectors are left
out; repeated rows are returned once each. Directions without variance are no
components, so equal vectors only, or none, give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import comb, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read

#: Grid steps in one unit, and the grid value of zero.
STEPS, ZERO = 64, 1_000_000
COMPONENTS = 16
#: Binary digits of the trace to which eigenvalues are narrowed down.
DIGITS = 160
#: Matrix entries that a task reduces together.
TOGETHER = 1 << 21


class Whitening(NamedTuple):
    """``n`` different vectors, their ``sums`` (relative to zero), eigenvalues, and components as columns."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float


def on_grid(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the vectors that count, and their entries in grid steps from zero."""
    length = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(length == size)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = np.floor(flat.to_numpy(zero_copy_only=False) * STEPS).reshape(len(rows), size)  # null becomes nan
    good = (np.abs(values) < 2.0 ** 62).all(1)
    return rows[good], values[good].astype(np.int64)


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding."""
    top = max(1, int(np.abs(x).max(initial=0)))
    step = (1 << 53) // top ** 2
    if not step:
        return x.astype(object).T @ x.astype(object)
    total = np.zeros((x.shape[1],) * 2, object)
    for i in range(0, len(x), step):
        part = x[i:i + step].astype(float)
        total += (part.T @ part).astype(np.int64)
    return total


def scatter_sums(vectors: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and sums of products of the different vectors on the grid."""

    def to_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = on_grid(batch.column(0), size)[1]
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in x], pa.binary())], ["x"])

    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, both = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, size)
            n, sums, both = n + len(x), sums + x.astype(object).sum(0), both + products(x)
        if n:
            values = [n, *sums.tolist(), *both[upper].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(map(Decimal, values), pa.decimal128(38, 0))],
                                             ["at", "value"])

    parts = vectors.mapInArrow(to_grid, "x binary").distinct().mapInArrow(add, "at int, value decimal(38,0)")
    rows = dict(parts.groupBy("at").agg(F.sum("value")).collect())  # one row for each entry of the matrix
    values = [int(rows.get(i, 0)) for i in range(1 + size + len(upper[0]))]
    both = np.zeros((size, size), object)
    both[upper] = values[1 + size:]
    return values[0], values[1:1 + size], both + np.triu(both, 1).T


def primes_below(top: int) -> Iterator[int]:
    """Primes from ``top`` downwards; the four bases decide for numbers below 3 billion."""
    for p in range(top - 1 | 1, 2, -2):
        odd, twos = p - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if all(pow(base, odd, p) == 1 or any(pow(base, odd << k, p) == p - 1 for k in range(twos)) for base in (2, 3, 5, 7)):
            yield p


def characteristic_polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo every prime, from the constant one up; one row for each prime."""
    size, p = len(matrix), primes[:, None, None]
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    every = np.arange(len(primes))
    for m in range(1, size - 1):
        # bring an invertible entry below the diagonal, then clear the column under it
        pivot = m + (h[:, m:, m - 1] != 0).argmax(1)
        h[every, m], h[every, pivot] = h[every, pivot], h[every, m]
        h[every, :, m], h[every, :, pivot] = h[every, :, pivot], h[every, :, m]
        inverse = np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(h[:, m, m - 1], primes)])
        factor = h[:, m + 1:, m - 1] * inverse[:, None] % p[:, 0]
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, m:m + 1] % p) % p
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None] % p).sum(2)) % p[:, 0]
    poly = np.zeros((size + 1, len(primes), size + 1), np.int64)
    poly[0, :, 0] = 1
    q = primes[:, None]
    for k in range(size):
        poly[k + 1, :, 1:] = poly[k, :, :-1]
        poly[k + 1] = (poly[k + 1] - h[:, k, k, None] * poly[k] % q) % q
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            poly[k + 1] = (poly[k + 1] - (below * h[:, i, k] % primes)[:, None] * poly[i] % q) % q
    return poly[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients for a symmetric matrix without negative eigenvalues, from the constant one up."""
    size, trace = len(matrix), int(np.trace(matrix))
    # a coefficient is largest when all eigenvalues are equal
    bound = 2 * max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1)) + 1
    primes, modulus = [], 1
    for p in primes_below(1 << 31):
        if modulus > bound:
            break
        primes.append(p)
        modulus *= p
    step = max(1, TOGETHER // size ** 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                own = batch.column(0).slice(i, step)
                rows = characteristic_polynomials(matrix, own.to_numpy())
                yield pa.RecordBatch.from_arrays([own, pa.array(rows.tolist(), pa.list_(pa.int64()))], ["prime", "rest"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInArrow(reduce, "prime long, rest array<long>")
    total = [0] * (size + 1)
    for prime, rest in rests.collect():
        unit = modulus // prime
        unit *= pow(unit, -1, prime)
        total = [t + unit * r for t, r in zip(total, rest)]
    return [(t + modulus // 2) % modulus - modulus // 2 for t in total]


def roots_above(poly: list[int], a: int) -> int:
    """How many roots of a polynomial with real roots only lie above ``a``: the sign changes after moving ``a`` to zero."""
    c = poly[:]
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += a * c[k + 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int, top: int) -> list[int]:
    """The ``count`` largest roots above 0 and up to ``top``, falling, each rounded up."""
    found: list[int] = []
    todo = [(0, top, roots_above(poly, 0), 0)]
    while todo and len(found) < count:
        low, high, above_low, above_high = todo.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found += [high] * (above_low - above_high)
        elif above_low - above_high > 1:
            middle = (low + high) // 2
            above = roots_above(poly, middle)
            todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
        else:
            while high - low > 1:  # a single root: the sign tells its side
                middle, value = (low + high) // 2, 0
                for c in reversed(poly):
                    value = value * middle + c
                if value == 0 or (value > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle
            found.append(high)
    return found[:count]


def eigenvector(matrix: np.ndarray, value: int, shift: int, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector that ``matrix - value / 2 ** shift`` takes to zero, at right angles to ``others``."""
    size, unit = len(matrix), 1 << 128
    scale = int(np.trace(matrix))
    near = np.array([[float(v) for v in row] for row in ((matrix << shift) - value * np.eye(size, dtype=int).astype(object)) * unit // (scale << shift)]) / unit
    rng = np.random.default_rng(size + len(others))
    v = rng.normal(size=size)
    nudge = near + 1e-15 * np.eye(size)
    for _ in range(4):
        for u in others:
            v -= (u @ v) * u
        v = np.linalg.solve(nudge, v / np.linalg.norm(v))
    v /= np.linalg.norm(v)
    exact = np.array([int(x * 2.0 ** 60) << 68 for x in v], object)
    for _ in range(8):
        # correct at right angles to v; the residual is computed in integers
        residual = (value * exact - (matrix.dot(exact) << shift)) // (scale << shift)
        border = np.block([[near, v[:, None]], [v[None], np.zeros((1, 1))]])
        change = np.linalg.lstsq(border, np.array([*(float(r) / unit for r in residual), 0.0]), rcond=None)[0][:-1]
        if not np.abs(change).max() < 1e-3:
            break  # eigenvalues too close to tell apart: any direction of their common space will do
        exact = exact + np.array([int(c * 2.0 ** 120) << 8 for c in change], object)
        if np.abs(change).max() < 2.0 ** -70:
            break
    length = isqrt(int(exact.dot(exact)))
    v = np.array([float(e * unit // length) / unit for e in exact])
    for u in others:
        v -= (u @ v) * u
    return v / np.linalg.norm(v)


def fit(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of a table with one column of vectors; None without variance."""
    lengths = vectors.groupBy(F.size(F.col(vectors.columns[0])).alias("size")).count().filter("size > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return None
    n, sums, both = scatter_sums(vectors, usual["size"])
    column = np.array(sums, object)
    scatter = n * both - np.outer(column, column)  # n * n times the covariance
    trace = int(np.trace(scatter))
    if not trace:
        return None
    shift = max(0, DIGITS - trace.bit_length())
    poly = characteristic_polynomial(vectors.sparkSession, scatter)
    fine = [c << shift * (len(scatter) - k) for k, c in enumerate(poly)]
    components: list[np.ndarray] = []
    # below a part in 10 ** 15 of the trace, double precision can't whiten
    roots = [r for r in largest_roots(fine, count, (trace << shift) + 1) if r * 10 ** 15 > trace << shift]
    for root in roots:
        components.append(eigenvector(scatter, root, shift, components))
    values = np.array([r / (n * n << shift) for r in roots])
    white = np.column_stack(components) / np.sqrt(values)
    covariance = np.array([[v / n ** 2 for v in row] for row in scatter.tolist()])
    error = np.abs(white.T @ covariance @ white - np.eye(len(roots))).max()
    return Whitening(n, sums, values, np.column_stack(components), trace / n ** 2, float(error))


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each vector and component: ``whitened`` and how far the vector lies from the mean (``deviation``)."""
    n, size = model.n, len(model.sums)
    whole, rest = np.array([s // n for s in model.sums], object), np.array([s % n for s in model.sums], object)
    scaled = model.components / np.sqrt(model.values)
    share = model.values / model.trace

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = on_grid(batch.column(1), size)
            if not len(at):
                continue
            top = int(np.abs(x).max()) + max(abs(w) for w in whole) + 1
            kind = np.int64 if size * top * max(top, n) < 1 << 63 else object
            away = x.astype(kind) - whole.astype(kind)
            # sum of (n * away - rest) ** 2; only its last step needs more than 64 bits
            squares, cross = (away * away).sum(1).tolist(), (away * rest.astype(kind)).sum(1).tolist()
            fixed = sum(r * r for r in rest)
            deviation = [n * (n * a - 2 * b) + fixed for a, b in zip(squares, cross)]
            deviation = pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64())
            white = (away.astype(float) - (rest / n).astype(float)) @ scaled
            k = white.shape[1]
            again = pa.array(np.repeat(np.arange(len(at)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)).take(again), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                 deviation.take(again), pa.array(white.ravel()), pa.array(np.tile(share, len(at)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = rows.schema[id_col].dataType.simpleString()
    out = rows.select(id_col, vector_col).mapInArrow(run, f"vec_id {kind}, component int, deviation long, whitened double, explained double")
    return out.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                      F.lit(model.identity_error).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the leading components of all different ones."""
    rows = read(spark, tables_dir, "embeddings")
    model = fit(rows.select("embedding"))
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                         "identity_error double")
    return whiten(rows, model)
