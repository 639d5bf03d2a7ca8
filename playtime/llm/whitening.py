"""Embedding whitening by a singular value decomposition of the centred rows.

* Tasks reduce their centred rows to triangular factors block by block (QR); factors are
  stacked and reduced again, so one small matrix R reaches the driver and no product of
  rows with themselves is ever formed, which would cost half of the digits.
* Householder reflections turn R into a bidiagonal matrix.
* Its singular values come from quotient-difference transforms with shifts (dqds), accurate
  to their last digits however small they are.
* Each singular vector is solved from twisted factorisations, at the place where the twist
  is smallest, and cleared of what rounding left in it of those before.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtime.session import materialize

_EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of a square matrix = U B V'."""
    work, n = matrix.astype(float).copy(), len(matrix)
    right = np.eye(n)

    def reflection(x: np.ndarray) -> tuple[np.ndarray, float]:
        v, size = x.copy(), np.linalg.norm(x)
        v[0] += np.copysign(size, x[0])
        square = v @ v
        return v, 2 / square if square else 0.0

    for k in range(n):
        v, scale = reflection(work[k:, k])
        work[k:, k:] -= scale * np.outer(v, v @ work[k:, k:])
        if k < n - 2:
            v, scale = reflection(work[k, k + 1 :])
            work[k:, k + 1 :] -= scale * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= scale * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One quotient-difference transform with a shift; also returns the running differences d."""
    new_q, new_e, all_d, d = [], [], [], q[0] - shift
    for i, link in enumerate(e):
        all_d.append(d)
        total = d + link
        new_q.append(total)
        ratio = q[i + 1] / total if total else 0.0
        new_e.append(link * ratio)
        d = (d * ratio if total else q[i + 1]) - shift
    all_d.append(d)
    new_q.append(d)
    return new_q, new_e, all_d


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    q, e = (diagonal**2).tolist(), (upper**2).tolist()
    total, found = 0.0, []
    while q:
        # Without a shift the differences bound the smallest value from below: 1 / sum(1 / d).
        q, e, d = _transform(q, e, 0.0)
        while e and e[-1] <= _EPS**2 * (total + q[-1]) or len(q) == 1 or (e and q[-1] == 0 == e[-1]):
            found.append(total + q.pop())
            if not e:
                break
            e.pop()
        if not q or len(d) != len(q):
            continue
        shift = 0.0 if min(d) <= 0 else (1 - 8 * len(d) * _EPS) / sum(1 / x for x in d)
        while shift > 0:
            trial = _transform(q, e, shift)
            if min(trial[2]) >= 0:
                q, e, total = trial[0], trial[1], total + shift
                break
            shift = shift / 4 if shift > total * _EPS else 0.0
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float, place: int) -> np.ndarray:
    """A vector nearly solving (B'B - value) z = 0, from factorisations that meet at the
    `place`-th best twist."""
    n = len(diagonal)
    main = diagonal**2 + np.concatenate(([0.0], upper**2)) - value
    side = diagonal[:-1] * upper
    tiny = _EPS * _EPS * max(value, np.abs(main).max(), np.finfo(float).tiny)
    down, up = main.copy(), main.copy()
    for i in range(n - 1):
        down[i] = down[i] if abs(down[i]) > tiny else tiny
        down[i + 1] -= side[i] ** 2 / down[i]
    for i in range(n - 1, 0, -1):
        up[i] = up[i] if abs(up[i]) > tiny else tiny
        up[i - 1] -= side[i - 1] ** 2 / up[i]
    twist = int(np.argsort(np.abs(down + up - main), kind="stable")[place])
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -side[i] * z[i + 1] / down[i]
    for i in range(twist, n - 1):
        z[i + 1] = -side[i] * z[i] / up[i + 1]
    return z / np.linalg.norm(z)


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, largest first, and as columns its first right
    singular vectors: `count` of them, or fewer if the others' values are zero but for rounding."""
    diagonal, upper, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, upper)
    count = min(count, int((values > len(values) * _EPS * values[0]).sum()))
    if not count:
        return values, right[:, :0]
    size = np.sqrt(values[0])
    diagonal, upper, scaled = diagonal / size, upper / size, values / size**2
    vectors: list[np.ndarray] = []
    for k in range(count):
        for place in range(len(diagonal)):  # equal values may need another twist each
            z = _twisted(diagonal, upper, scaled[k], place)
            for earlier in vectors * 2:
                z = z - (earlier @ z) * earlier
            if np.linalg.norm(z) > 0.1:
                break
        vectors.append(z / np.linalg.norm(z))
    return values, right @ np.stack(vectors, axis=1)


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep vectors of finite numbers, as scaled whole numbers in 8 bytes each."""
    for batch in batches:
        vectors = batch["vector"].cast(pa.large_list(pa.float64()))
        offsets = vectors.offsets.to_numpy()
        numbers = pc.fill_null(vectors.values, np.nan).to_numpy(zero_copy_only=False)
        bad = np.concatenate(([0], np.cumsum(~np.isfinite(numbers))))
        whole = (np.floor(64 * np.nan_to_num(numbers, posinf=0, neginf=0)) + 1_000_000).astype("<i8")
        x = pa.Array.from_buffers(pa.large_binary(), len(vectors), [None, pa.py_buffer(8 * offsets), pa.py_buffer(whole)])
        good = pa.array((bad[offsets[1:]] == bad[offsets[:-1]]) & (offsets[1:] > offsets[:-1]) & vectors.is_valid().to_numpy(zero_copy_only=False))
        kept = pa.RecordBatch.from_arrays([batch["id"], x.cast(pa.binary())], ["id", "x"])
        yield kept.filter(good)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of rows and the sum per dimension of a task."""
    n, total = 0, 0
    for batch in batches:
        if batch.num_rows:
            n, total = n + batch.num_rows, total + _matrix(batch["x"]).sum(0)
    if n:
        places = pa.array(np.arange(len(total), dtype=np.int32))
        yield pa.RecordBatch.from_arrays([places, pa.array([n] * len(total)), pa.array(total)], ["place", "n", "total"])


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _reduced(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The triangular factor of a task's centred rows."""
    factor = np.zeros((0, len(sums)))
    for batch in batches:
        if batch.num_rows:
            centred = (n * _matrix(batch["x"]) - sums) / n  # exact until the division
            factor = _triangle(np.concatenate((factor, centred)))
    if len(factor):
        yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()])], ["factor"])


def _stacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    factor = np.zeros((0, width))
    for batch in batches:
        for part in batch["factor"].to_pylist():
            factor = _triangle(np.concatenate((factor, np.frombuffer(part).reshape(-1, width))))
    if len(factor):
        yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()])], ["factor"])


_OUTPUT = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _whitened(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, directions: np.ndarray, explained: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    count = directions.shape[1]
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            apart = n * _matrix(part["x"]) - sums
            rows = len(apart)
            columns = [
                part["id"].take(pa.array(np.repeat(np.arange(rows), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, n)),
                pa.array(np.repeat((apart * apart).sum(1), count)),
                pa.array((apart / n @ directions).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * count, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _OUTPUT.split(", ")])


def whiten(vectors: DataFrame, components: int = 16, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector along the first principal directions.

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those
    of another length than most (the longer one of equally common lengths). Entries c count as
    floor(64 c) + 1,000,000. The covariance is that of the distinct vectors. Returns one
    row per vector and direction with positive variance: its id, `component` (from 1),
    `n` (distinct vectors), `deviation` (sum of squares of n x - S, S being the sum of
    the distinct vectors), `whitened`, `explained` (the direction's share of the variance)
    and `identity_error` (largest distance of the whitened covariance from the identity).
    Repeated rows are all returned. Without two different vectors the result is empty.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").alias("vector"))
    rows = rows.mapInArrow(_whole_numbers, "id long, x binary")
    distinct = materialize(rows.groupBy("x").count())
    size = F.length("x").alias("bytes")
    lengths = distinct.groupBy(size).agg(F.sum("count").alias("rows")).orderBy(F.desc("rows"), F.desc("bytes")).first()
    empty = spark.createDataFrame([], _OUTPUT).withColumnRenamed("id", id_column)
    if lengths is None:
        return empty
    rows, distinct = (table.where(F.length("x") == lengths["bytes"]) for table in (rows, distinct))
    totals = distinct.mapInArrow(_sums, "place int, n long, total long").groupBy("place").agg(F.sum("n"), F.sum("total")).orderBy("place").collect()
    n, sums = totals[0][1], np.array([r[2] for r in totals])
    width = len(sums)
    factors = distinct.mapInArrow(partial(_reduced, n=n, sums=sums), "factor binary")
    for tasks in (16, 1):  # small factors, one per task
        factors = factors.repartition(tasks).mapInArrow(partial(_stacked, width=width), "factor binary")
    factor = np.frombuffer(factors.first()[0]).reshape(-1, width)
    factor = np.concatenate((factor, np.zeros((width - len(factor), width))))
    values, directions = principal_directions(factor, min(components, width))
    variances = values / n
    count = directions.shape[1]
    if not count:
        return empty
    scaled = directions / np.sqrt(variances[:count])
    whitened = factor @ scaled
    error = float(np.abs(whitened.T @ whitened / n - np.eye(count)).max())
    explained = variances[:count] / variances.sum()
    apply = partial(_whitened, n=n, sums=sums, directions=scaled, explained=explained, error=error)
    return rows.mapInArrow(apply, _OUTPUT).withColumnRenamed("id", id_column)
