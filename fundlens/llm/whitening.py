"""Whitening of embeddings: centred, turned onto their main directions and scaled to variance 1.

The covariance of whole-numbered vectors is summed exactly, task by task.  Its
eigenvectors are found in single precision and corrected in double precision by the
matrix-multiplication steps of Ogita and Aishima; eigenvalues too close for those steps
to tell apart are solved again on their own subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An entry c counts as the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Entries this large belong to no embedding; the bound keeps all sums exact.
LARGEST = 2.0**20
#: Corrections at most; each squares the error, so a few reach double precision.
STEPS = 12
#: Eigenvalues nearer than this, against the matrix's norm, are always solved together: dividing by their gap would lose half the digits.
CLOSE = 1e-8
#: Directions whose variance is under this share of the total have none but rounding.
FLAT = 1e-13


@dataclass
class Whitening:
    """A fitted whitening: ``components`` holds one unit vector for each column."""

    n: int
    sums: np.ndarray  # of each dimension, as whole numbers
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """Each dimension's mean, to the nearest whole number."""
        return np.array([round(int(s) / self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the sums hold beyond ``n`` times the centre; under n / 2 in size."""
        return self.sums - self.n * self.centre

    def apply(self, whole: np.ndarray) -> np.ndarray:
        """Rows of whole numbers as whitened coordinates."""
        return (whole - self.centre - self.rest / self.n) @ (self.components / np.sqrt(self.variances))

    def deviations(self, whole: np.ndarray) -> list[int | None]:
        """For each row the exact sum of (n * x - sum) ** 2; None where it has over 38 digits."""
        off = whole - self.centre
        largest = self.n * (int(np.abs(off).max(initial=0)) + 1)
        exact = np.int64 if largest**2 * max(1, off.shape[1]) < 2**62 else object
        away = off.astype(exact) * self.n - self.rest.astype(exact)
        return [int(v) if v < 10**38 else None for v in (away * away).sum(1)]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without null vectors and those with null, non-finite or too large entries."""
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    return vectors.where(F.col("embedding").isNotNull() & ~F.coalesce(odd, F.lit(True))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )


def _whole(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The embeddings of a batch as rows of whole numbers."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * SCALE).astype(np.int64).reshape(-1, length) + OFFSET


Sums = dict[int, tuple[int, np.ndarray]]


def _summed(vectors: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], Sums], kind: type) -> DataFrame:
    """(key, n, sums): the rows and sums that ``partial`` finds in each task, added up for each key.

    Sums travel as one array for each key and task, so no task and no row grows with the data.
    """
    columns = "key int, n long, sums binary"

    def rows(found: Sums) -> pa.RecordBatch:
        raw = [sums.astype(kind).tobytes() for _, sums in found.values()]
        counts = pa.array([n for n, _ in found.values()], pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), counts, pa.array(raw, pa.binary())], ["key", "n", "sums"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield rows(partial(batches))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Sums = {}
        for batch in batches:
            for row in batch.to_pylist():
                n, sums = total.get(row["key"], (0, 0))
                total[row["key"]] = n + row["n"], sums + np.frombuffer(row["sums"], kind)
        yield rows(total)

    return vectors.mapInArrow(start, columns).repartition("key").mapInArrow(add, columns)


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Rows of the commonest length and their sums; the longer wins a tie."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Sums:
        found: Sums = {}
        for batch in batches:
            lengths = np.asarray(batch.column("embedding").value_lengths())
            for length in np.unique(lengths).tolist():
                whole = _whole(batch.filter(pa.array(lengths == length)), length)
                n, sums = found.get(length, (0, 0))
                found[length] = n + len(whole), sums + whole.sum(0)
        return found

    best = _summed(vectors.where(F.size("embedding") > 0), partial, np.int64).orderBy(F.desc("n"), F.desc("key")).first()
    return (best["n"], np.frombuffer(best["sums"], np.int64)) if best else (0, np.zeros(0, np.int64))


def _products(vectors: DataFrame, rows_of: Callable[[pa.RecordBatch], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the columns of ``rows_of``, and of the products of each two of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Sums:
        n, total = 0, np.zeros((width + 1, width))
        for batch in batches:
            rows = rows_of(batch)
            n += len(rows)
            total[:width] += rows.T @ rows
            total[width] += rows.sum(0)
        return {key: (n, sums) for key, sums in enumerate(total)}

    found = {r["key"]: np.frombuffer(r["sums"]) for r in _summed(vectors, partial, np.float64).collect()}
    total = np.stack([found[i] for i in range(width + 1)])
    return total[width], total[:width]


def _covariance(sums: np.ndarray, products: np.ndarray, n: int) -> np.ndarray:
    mean = sums / n
    return products / n - np.outer(mean, mean)


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, float]:
    """Approximate eigenvectors after one correction, and the size of that correction."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    s = (s + s.T) / 2  # rounding must not pull the vectors out of their right angles
    values = np.diag(s) / (1 - np.diag(r))
    blur = 2 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r))
    blur = max(blur, CLOSE * np.linalg.norm(a))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > blur
    change = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
    x = x + x @ change
    order = np.argsort(values)
    for near in np.split(order, np.flatnonzero(np.diff(values[order]) > blur) + 1):
        if len(near) > 1:  # too close to tell apart: what is left after their mean shows the difference
            part = x[:, near]
            rest = part.T @ (a @ part - part * values[near].mean())
            x[:, near] = part @ np.linalg.eigh((rest + rest.T) / 2)[1]
    return x, float(np.abs(change).max())


def eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest down, and unit eigenvectors as columns, to double precision."""
    size = np.abs(symmetric).max(initial=0) or 1.0
    a = symmetric / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    last = np.inf
    for _ in range(STEPS):
        x, change = _corrected(a, x)
        if change < 1e-15 or change > last / 2:  # only rounding is left
            break
        last = change
    x /= np.linalg.norm(x, axis=0)
    x *= np.where(np.take_along_axis(x, np.abs(x).argmax(0)[None], 0)[0] < 0, -1, 1)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def fit(vectors: DataFrame, components: int = 8) -> Whitening:
    """The whitening of ``vectors`` (vec_id, embedding) onto at most ``components`` main directions.

    Fits on all usable vectors of the commonest length; repeated rows count as often as
    they occur.  Directions without variance are left out, so equal vectors, one vector
    or an empty table give none.
    """
    rows = usable(vectors)
    n, sums = _totals(rows)
    length = len(sums)
    model = Whitening(n, sums, np.zeros((length, 0)), np.zeros(0), np.zeros(0))
    if not n:
        return model
    centre = model.centre
    covariance = _covariance(
        *_products(rows.where(F.size("embedding") == length), lambda b: (_whole(b, length) - centre).astype(np.float64), length), n
    )
    values, directions = eigenvectors(covariance)
    trace = np.trace(covariance)
    kept = np.flatnonzero(values > FLAT * trace)[:components]
    return Whitening(n, sums, directions[:, kept], values[kept], values[kept] / (trace or 1))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): each usable vector in whitened coordinates.

    ``deviation`` is the exact sum of (n * x - sum of x) ** 2 over the dimensions, null
    beyond 38 digits.  Vectors that are null, hold null or non-finite entries or have
    another length than the model's have no row.  Repeated rows each have theirs; other
    columns are ignored.
    """
    length = len(model.sums)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch, length)
            turned = model.apply(whole)
            ends = np.arange(len(turned) + 1, dtype=np.int32) * turned.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(model.deviations(whole), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(turned.ravel())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    fitting = usable(vectors).where((F.size("embedding") == length) & F.lit(length > 0))
    return fitting.mapInArrow(rows, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity matrix."""
    length, width = len(model.sums), model.components.shape[1]
    if not width:
        return 0.0
    rows = usable(vectors).where(F.size("embedding") == length)
    covariance = _covariance(*_products(rows, lambda b: model.apply(_whole(b, length)), width), model.n)
    return float(np.abs(covariance - np.eye(width)).max())
