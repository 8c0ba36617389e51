"""Whitened leading components of embeddings, by spectrum slicing.

The number of positive pivots in the LDL' factorisation of a shifted symmetric matrix is the number of
its eigenvalues above the shift. Halving intervals by such counts isolates each leading eigenvalue of
the covariance; Rayleigh quotient iteration then converges to it cubically, and two more counts
certify that it has the number it was sought for. The counts are taken on a tridiagonal matrix with
the same eigenvalues, where the factorisation is a short recursion that is safe without pivoting.

Spark tasks add up the covariance over all rows; the driver only sees matrices of the embedding's
dimension. Entries are whole numbers, so that means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries become floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Entries of this size and above have no exact whole number; vectors with such an entry take no part.
LARGEST = 2.0**42
#: Eigenvalues below this share of the largest are rounding, not variance.
NO_VARIANCE = 1e-12
#: Numbers that a task works on at once.
CHUNK = 1 << 20

RESULT_SCHEMA = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
                 "identity_error double")


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and neighbouring diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.astype(np.float64).copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted matrix's LDL' factorisation."""
    tiny = np.finfo(np.float64).eps * (np.abs(diagonal).max() + 1e-300)
    count, pivot = 0, 1.0
    for own, link in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()], strict=True):
        pivot = own - link / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Directions without variance are left out, so there may be fewer than ``wanted``.
    """
    diagonal, beside = tridiagonal(matrix)
    reach = np.abs(diagonal) + np.append(np.abs(beside), 0) + np.insert(np.abs(beside), 0, 0)
    top = float(reach.max(initial=0))
    random = np.random.default_rng(0)
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(wanted, len(matrix)) + 1):
        low, high = 0.0, top * (1 + 1e-9)
        # Halve until even three such intervals hold this eigenvalue alone, or rounding hides what is left.
        while high - low > 1e-14 * top and (count_above(diagonal, beside, 2 * low - high) != number
                                            or count_above(diagonal, beside, 2 * high - low) != number - 1):
            middle = (low + high) / 2
            if count_above(diagonal, beside, middle) >= number:
                low = middle
            else:
                high = middle
        if high <= NO_VARIANCE * top:
            break
        value, vector = _converge(matrix, vectors, low, high, random)
        slack = 1e-10 * top
        if not count_above(diagonal, beside, value + slack) < number <= count_above(diagonal, beside, value - slack):
            raise ArithmeticError(f"eigenvalue {number} is not certified: {value} lies outside {low} to {high}")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _converge(matrix: np.ndarray, known: np.ndarray, low: float, high: float, random) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration within an interval, at right angles to the vectors ``known``."""
    def across(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - known @ (known.T @ x)
        return x / np.linalg.norm(x)

    vector, middle = across(random.normal(size=len(matrix))), (low + high) / 2
    value, shift, identity = middle, middle, np.eye(len(matrix))
    for _ in range(60):
        try:
            vector = across(np.linalg.solve(matrix - shift * identity, vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit: step beside it
            shift *= 1 + 1e-15
            continue
        value = float(vector @ matrix @ vector)
        away = np.linalg.norm(matrix @ vector - value * vector)
        if away <= 1e-14 * high:
            break
        # Some eigenvalue is within ``away`` of the quotient; only when that is the one sought, follow it.
        shift = value if away < high - low and low <= value <= high else middle
    return value, vector


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """(ids, whole numbers) of some rows at a time; all vectors have the same length."""
    width = len(batch.column("vector")[0])
    step = max(1, CHUNK // width)
    for start in range(0, batch.num_rows, step):
        part = batch.slice(start, step)
        entries = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield part.column("id"), np.floor(SCALE * entries).astype(np.int64).reshape(-1, width) + OFFSET


def _summed(rows: DataFrame, height: int, width: int, describe: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all rows of the (height, width) matrices that ``describe`` gives for some rows at a time.

    Every task adds up its own; the tasks' sums are added by matrix row.
    """
    dtype = {"long": np.int64, "double": np.float64}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width), dtype=dtype)
        for batch in batches:
            if batch.num_rows:
                for _, values in _vectors(batch):
                    total += describe(values)
        yield pa.RecordBatch.from_arrays([pa.array(range(height), pa.int32()), pa.array(list(total))], ["row", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        total = table.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, width).sum(axis=0)
        return pa.table({"row": table.column("row")[:1], "sums": pa.array([total])})

    schema = f"row int, sums array<{kind}>"
    result = np.zeros((height, width), dtype=dtype)
    for row in rows.mapInArrow(run, schema).groupBy("row").applyInArrow(merge, schema).toLocalIterator():
        result[row.row] = row.sums
    return result


def _squares(values: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row of whole numbers; None beyond 38 digits."""
    largest = int(np.abs(values).max(initial=0))
    if values.dtype == object or largest**2 * values.shape[1] >= 1 << 63:
        values = values.astype(object)
    return [total if total < 10**38 else None for total in (values * values).sum(axis=1).tolist()]


def whiten(rows: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's whitened leading components, fitted on all vectors.

    Returns a row for each vector and component: ``n`` vectors in all; ``deviation``, n² times the
    vector's squared distance from their mean, exactly (null beyond 38 digits); ``whitened``, the component at unit
    variance; ``explained``, its share of the variance; and ``identity_error``, how far the whitened
    values' covariance is from the identity at most.

    Vectors that are null, hold null or non-finite numbers or numbers of 2**42 and more, or are not of
    the table's usual length take no part. Repeated rows count each; a null id stays null; other
    columns are ignored. There are fewer components where fewer directions vary, and no rows where
    none does: an empty table, a single vector, or equal vectors only.
    """
    spark = rows.sparkSession
    usable = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
              .filter(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & (F.size("vector") > 0)))
    width, = usable.agg(F.mode(F.size("vector"), True)).first()
    if width is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    usable = usable.filter(F.size("vector") == width)

    def halves(x: np.ndarray) -> np.ndarray:  # sums of both halves of the bits cannot overflow
        return np.stack([np.full(width, len(x)), (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])

    counts, high, low = (row.tolist() for row in _summed(usable, 3, width, halves, "long"))
    n, sums = counts[0], [(a << 32) + b for a, b in zip(high, low, strict=True)]

    def scaled(x: np.ndarray) -> np.ndarray:
        """n times each vector's difference from the mean, in whole numbers."""
        if n * int(np.abs(x).max()) + max(map(abs, sums)) < 1 << 63:
            return n * x - np.array(sums, dtype=np.int64)
        return n * x.astype(object) - np.array(sums, dtype=object)

    def centred(x: np.ndarray) -> np.ndarray:
        return scaled(x).astype(np.float64) / n

    covariance = _summed(usable, width, width, lambda x: centred(x).T @ centred(x), "double") / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = leading_eigenpairs(covariance, components)
    if not len(values):
        return spark.createDataFrame([], RESULT_SCHEMA)
    unit, share = vectors / np.sqrt(values), values / np.trace(covariance)
    k = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ unit
        return np.vstack([white.T @ white, white.sum(axis=0)])

    measured = _summed(usable, k + 1, k, moments, "double") / n
    error = float(np.abs(measured[:-1] - np.outer(measured[-1], measured[-1]) - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = pa.decimal128(38, 0)
        for batch in batches:
            for ids, x in _vectors(batch) if batch.num_rows else ():
                every, size = np.repeat(np.arange(len(x)), k), len(x) * k
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(every)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(size, n)), pa.array(_squares(scaled(x)), number).take(pa.array(every)),
                     pa.array((centred(x) @ unit).ravel()), pa.array(np.tile(share, len(x))), pa.array(np.full(size, error))],
                    [part.split()[0] for part in RESULT_SCHEMA.split(", ")])

    return usable.mapInArrow(run, RESULT_SCHEMA)
