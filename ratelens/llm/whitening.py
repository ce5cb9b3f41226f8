"""Whiten vectors along the exact principal axes of their covariance.

Components are taken as integers, so the scatter matrix of all vectors is exact,
and so is its characteristic polynomial: it is computed modulo many primes by
reduction to Hessenberg form and put together by the Chinese remainder theorem.
All its roots are real, so the signs of its shifted coefficients tell how many lie
above a value. That isolates every eigenvalue to any precision wanted, and one step of
inverse iteration in fixed-point integers gives its axis, however close the next one is.

Spark sums the scatter over all rows, and reduces the primes and finds the axes in tasks of their
own; only sums, whose number follows the number of dimensions, pass through its driver.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators.workspace import ship_library
from ratelens.sources.tables import read_table

SCALE = 64
COMPONENTS = 32
# Sums of whole numbers are exact in doubles below this, and in 64-bit integers below the other.
EXACT_DOUBLE, EXACT_LONG = float(1 << 53), float(1 << 62)
# Eigenvalues are known to this many binary places, and axes are computed with as many more.
ROOT_BITS = 64
AXIS_BITS = 192


# ---------------------------------------------------------------- exact linear algebra


def is_prime(n: int) -> bool:
    """Exact for numbers below 3,215,031,751."""
    if n % 2 == 0:
        return n == 2
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (0, 1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_for(matrix: np.ndarray) -> list[int]:
    """Primes below 2^31 whose product exceeds twice every coefficient of the characteristic polynomial."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The sums of products of eigenvalues are largest if all eigenvalues are equal.
    largest = max(math.comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))
    primes, product, candidate = [], 1, (1 << 31) - 1
    while product <= 2 * largest:
        if is_prime(candidate):
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of ``det(x - matrix)`` modulo a prime, constant first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        if pivot != k:
            h[[k, pivot]] = h[[pivot, k]]
            h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p  # the inverse step on the columns
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(1, size + 1):
        found[k, 1:] = found[k - 1, :-1]
        found[k] = (found[k] - h[k - 1, k - 1] * found[k - 1]) % p
        under = 1
        for i in range(k - 1, 0, -1):
            under = under * int(h[i, i - 1]) % p
            if not under:
                break
            found[k] = (found[k] - under * int(h[i - 1, k - 1]) % p * found[i - 1]) % p
    return found[size].tolist()


def combine(primes: list[int], remainders: list[list[int]]) -> list[int]:
    """The integers, positive or negative, with these remainders."""
    product = math.prod(primes)
    weights = [(product // p) * pow(product // p, -1, p) for p in primes]
    sums = [sum(w * r for w, r in zip(weights, column)) % product for column in zip(*remainders)]
    return [s - product if 2 * s > product else s for s in sums]


def n_above(polynomial: list[int], value: int) -> int:
    """How many roots exceed ``value``: the sign changes after shifting, as all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += value * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_at(polynomial: list[int], x: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * x + c
    return total


def largest_roots(polynomial: list[int], wanted: int, bound: int) -> list[tuple[int, int]]:
    """The positive roots among the largest ``wanted``, falling, as ``(root, multiplicity)``.

    Roots are in units of 2^-64 and rounded up. ``bound`` is no less than any root.
    Roots that agree to 64 binary places count as one.
    """
    size = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (size - k) for k, c in enumerate(polynomial)]
    found: list[tuple[int, int]] = []
    high = bound << ROOT_BITS
    open_ranges = [(0, high, n_above(scaled, 0), 0)]
    while open_ranges:  # the range of the largest roots is on top
        low, high, above_low, above_high = open_ranges.pop()
        n = above_low - above_high
        if not n or above_high >= wanted:
            continue
        if high - low == 1:
            found.append((high, n))
        elif n == 1:
            positive = value_at(scaled, high)
            while positive and high - low > 1:
                middle = (low + high) // 2
                there = value_at(scaled, middle)
                if there == 0:
                    high = middle
                    break
                low, high = (low, middle) if (there > 0) == (positive > 0) else (middle, high)
            found.append((high, 1))
        else:
            middle = (low + high) // 2
            above = n_above(scaled, middle)
            open_ranges += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_axes(matrix: np.ndarray, root: int, multiplicity: int) -> np.ndarray:
    """Unit vectors, one per row, that the matrix stretches by the eigenvalue ``root``.

    Solves for arbitrary right-hand sides with the matrix less the eigenvalue. That is
    nearly singular, so the solutions lie along the axes sought.
    """
    size, rng = len(matrix), random.Random(len(matrix))
    left = np.array([[int(x) << AXIS_BITS for x in row] for row in matrix], dtype=object)
    left[np.diag_indices(size)] -= root << (AXIS_BITS - ROOT_BITS)
    right = np.array([[rng.getrandbits(32) << AXIS_BITS for _ in range(multiplicity)] for _ in range(size)], dtype=object)
    rows = np.concatenate([left, right], axis=1)
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(rows[i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factors = np.array([(x << AXIS_BITS) // rows[k, k] for x in rows[k + 1 :, k]], dtype=object)
        if len(factors):
            rows[k + 1 :, k:] -= factors[:, None] * rows[k, k:] >> AXIS_BITS
    solved = rows[:, size:]
    for k in range(size - 1, -1, -1):
        known = (rows[k, k + 1 : size, None] * solved[k + 1 :]).sum(axis=0) >> AXIS_BITS if k + 1 < size else 0
        solved[k] = [(int(x) << AXIS_BITS) // rows[k, k] for x in solved[k] - known]
    axes = []
    for column in solved.T:
        longest = max(abs(x) for x in column)
        axis = np.array([float(Decimal(int(x)) / Decimal(int(longest))) for x in column])
        for _ in range(2):
            for other in axes:
                axis = axis - (axis @ other) * other
            axis /= np.sqrt(axis @ axis)
        axes.append(axis if axis[np.abs(axis).argmax()] > 0 else -axis)
    return np.array(axes)


# ---------------------------------------------------------------- sums over all vectors


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, values)`` for every length of vector in a batch: row numbers, and ``floor(64 * x)`` of the components.

    Leaves out vectors that are null or have components that are null, not finite or too large for a long.
    """
    lengths = np.array([-1 if n is None else n for n in pc.list_value_length(column).to_pylist()], np.int64)
    flat = np.asarray(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False), np.float64)
    starts = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))])[:-1]
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        with np.errstate(over="ignore", invalid="ignore"):
            values = np.floor(flat[starts[rows][:, None] + np.arange(length)] * SCALE)
            good = (np.abs(values) < EXACT_LONG).all(axis=1)  # false for NaN as well
        if good.any():
            yield rows[good], values[good]


def exact_scatter(values: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns, as Python integers."""
    most = float(np.abs(values).max(initial=0))
    if most * most * len(values) < EXACT_DOUBLE:
        return (values.T @ values).astype(np.int64).astype(object)
    whole = values.astype(np.int64).astype(object)
    return whole.T @ whole


def sum_scatter(df: DataFrame, start: Callable[[], Callable[[pa.Array], Iterator[np.ndarray]]], kind: str) -> dict[int, np.ndarray]:
    """Scatter matrices of the vectors that ``start()`` makes of the ``embedding`` column, by their length.

    Every vector gets a leading 1, so row 0 holds the count and the sums of the components.
    Each task sends one row per pair of dimensions.
    """
    exact = kind != "double"
    value_type = pa.decimal128(38, 0) if exact else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each, sums = start(), {}
        for batch in batches:
            for values in each(batch.column("embedding")):
                values = np.concatenate([np.ones((len(values), 1)), values], axis=1)
                scatter = exact_scatter(values) if exact else values.T @ values
                sums[len(scatter)] = sums.get(len(scatter), 0) + scatter
        for size, scatter in sums.items():
            i, j = np.triu_indices(size)
            total = [Decimal(int(v)) for v in scatter[i, j]] if exact else scatter[i, j]
            columns = [pa.array(np.full(len(i), size - 1)), pa.array(i), pa.array(j), pa.array(total, value_type)]
            yield pa.RecordBatch.from_arrays(columns, ["size", "i", "j", "total"])

    parts = df.select("embedding").mapInArrow(run, f"size long, i long, j long, total {kind}")
    found: dict[int, np.ndarray] = {}
    for size, i, j, total in parts.groupBy("size", "i", "j").agg(F.sum("total")).collect():
        scatter = found.setdefault(size, np.zeros((size + 1, size + 1), object if exact else float))
        scatter[i, j] = scatter[j, i] = int(total) if exact else total
    return found


# ---------------------------------------------------------------- whitening


@dataclass
class Axes:
    """What whitens vectors of one length; ``roots`` are eigenvalues of the scatter times ``n``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    roots: np.ndarray
    explained: np.ndarray

    def deviations(self, values: np.ndarray) -> np.ndarray:
        """``n * x - S``: exact whole numbers, as longs where they fit."""
        largest = self.n * float(np.abs(values).max()) + max(abs(int(s)) for s in self.sums)
        kind = np.int64 if largest < EXACT_LONG else object
        return values.astype(np.int64).astype(kind) * self.n - self.sums.astype(kind)

    def whiten(self, values: np.ndarray) -> np.ndarray:
        return self.deviations(values).astype(np.float64) @ self.axes.T / np.sqrt(self.roots)


def squared_lengths(rows: np.ndarray) -> list[Decimal]:
    if rows.dtype != object and float(np.abs(rows).max()) ** 2 * rows.shape[1] >= EXACT_LONG:
        rows = rows.astype(object)
    return [Decimal(int(v)) for v in (rows * rows).sum(axis=1)]


def in_tasks(spark: SparkSession, jobs: list[tuple], run: Callable[..., list]) -> list[list]:
    """Results of ``run(*job)`` for every job, each a list of numbers, computed in tasks."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                made = pa.array([run(*jobs[number])], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array([number]), made], ["number", "made"])

    tasks = min(len(jobs), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(jobs), 1, tasks).mapInArrow(each, "number long, made array<double>").collect()
    return [r["made"] for r in sorted(rows, key=lambda r: r["number"])]


def principal_axes(spark: SparkSession, scatter: np.ndarray, wanted: int) -> Axes | None:
    """The axes of largest variance, as far as it is positive; None if the vectors are all equal."""
    n, sums = int(scatter[0, 0]), scatter[0, 1:]
    matrix = n * scatter[1:, 1:] - np.outer(sums, sums)
    trace = int(np.trace(matrix))
    if not trace:
        return None
    primes = primes_for(matrix)
    shared = spark.sparkContext.broadcast(matrix)
    # Remainders are below 2^31, which doubles hold exactly.
    remainders = in_tasks(spark, [(p,) for p in primes], lambda p: polynomial_modulo(shared.value, p))
    polynomial = combine(primes, [[int(r) for r in row] for row in remainders])
    roots = largest_roots(polynomial, wanted, trace + 1)
    found = in_tasks(spark, roots, lambda root, times: null_axes(shared.value, root, times).ravel().tolist())
    axes = np.concatenate([np.reshape(a, (-1, len(matrix))) for a in found])[:wanted]
    values = [root for root, times in roots for _ in range(times)][:wanted]
    exact = np.array([root / (1 << ROOT_BITS) for root in values])
    return Axes(n, sums, axes, exact, np.array([root / (trace << ROOT_BITS) for root in values]))


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector in whitened coordinates: ``vec_id, n, deviation, whitened, explained, identity_error``.

    Components count as whole numbers ``x = floor(64 * c)``; a constant added to all of them would change
    nothing. The mean and covariance (divisor ``n``) are those of all ``n`` vectors, and ``whitened`` holds the centred vector along the
    axes of largest variance, each divided by the standard deviation there; ``explained`` holds
    the axes' shares of the total variance. ``deviation`` is the exact sum of ``(n * x - S)^2`` with the
    sums ``S`` of all vectors. ``identity_error`` is how far the covariance of the whitened vectors is from the
    identity, measured over all rows.

    Vectors that are null or have null, non-finite or immense components (2^62 and more after scaling), and
    empty ones, are left out. Vectors of different lengths are whitened apart. Axes without variance are left out, so
    equal vectors get empty lists. Repeated rows count each time, and other columns are not read.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    plain = lambda: lambda column: (values for _, values in whole_vectors(column))
    scatters = sum_scatter(vectors, plain, "decimal(38,0)")
    models = {size: principal_axes(spark, scatter, components) for size, scatter in scatters.items()}
    shared = spark.sparkContext.broadcast(models)

    def start_whitening():
        def whitened(column: pa.Array) -> Iterator[np.ndarray]:
            for _, values in whole_vectors(column):
                if model := shared.value[values.shape[1]]:
                    yield model.whiten(values)

        return whitened

    error = 0.0
    for measured in sum_scatter(vectors, start_whitening, "double").values():
        n, means = measured[0, 0], measured[0, 1:] / measured[0, 0]
        covariance = measured[1:, 1:] / n - np.outer(means, means)
        error = max(error, float(np.abs(covariance - np.eye(len(means))).max()))

    counts = {size: int(scatter[0, 0]) for size, scatter in scatters.items()}
    names = ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]
    lists = pa.list_(pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in whole_vectors(batch.column("embedding")):
                model, m = shared.value[values.shape[1]], len(rows)
                if model:
                    deviation, white, explained = squared_lengths(model.deviations(values)), model.whiten(values), model.explained
                else:
                    deviation, white, explained = [Decimal(0)] * m, np.zeros((m, 0)), np.zeros(0)
                ends = pa.array(np.arange(m + 1) * len(explained), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(rows)),
                    pa.array(np.full(m, counts[values.shape[1]])),
                    pa.array(deviation, pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(ends, pa.array(white.ravel())).cast(lists),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(explained, m))).cast(lists),
                    pa.array(np.full(m, error)),
                ], names)

    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, schema)


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``."""
    rows = whiten_vectors(vectors)
    along = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "along")
    return rows.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", along).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("along.whitened").alias("whitened"), F.col("along.explained").alias("explained"), "identity_error",
    )


def whitened_components_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whitened_components(read_table(spark, tables_dir, "embeddings"))
