"""Whitening of embeddings: projection on the leading components, scaled to unit variance.

The fit reads every different vector once. Tasks add up sums, then products of
centred vectors; only sums per dimension and one matrix per merging task reach
the driver, where the components are found. The resulting small matrix travels
to the tasks that whiten all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import shared_table
from lakeforge.llm.spectral import EPS, leading_components

#: Tasks that merge the partial sums of all others.
MERGERS = 4
#: Rows that a task multiplies at a time.
ROWS = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    """An array column whose rows have equal lengths, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part(rows)`` over all rows of the array column ``x``, in the type that ``part`` gives."""

    def add(batches: Iterator[pa.RecordBatch], of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for piece in of(batch):
                total = piece if total is None else total + piece
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.dtype.str]), pa.array([total.tobytes()], pa.binary())], names=["kind", "total"])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(batches, lambda b: (part(_matrix(b.column("x").slice(low, ROWS))) for low in range(0, len(b), ROWS)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(batches, lambda b: (np.frombuffer(t, k) for k, t in zip(b.column("kind").to_pylist(), b.column("total").to_pylist(), strict=True)))

    schema = "kind string, total binary"
    rows = vectors.select("x").mapInArrow(partial, schema).repartition(MERGERS).mapInArrow(merge, schema).collect()
    return sum((np.frombuffer(r.total, r.kind) for r in rows), np.zeros(1, np.int64)).reshape(shape)


def whiten_embeddings(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, steps: int = 256
) -> DataFrame:
    """Per usable vector: ``id_col``, ``n``, ``deviation``, and arrays ``whitened`` and ``explained``, with ``identity_error``.

    Vectors count in whole ``steps`` per unit, rounded down. The fit sees each
    different vector once: ``n`` vectors. ``whitened`` holds the coordinates
    on the leading components, strongest first, each with variance 1 over the
    fit; ``explained`` their shares of the total variance. ``deviation`` is
    the exact sum of squares of ``n`` times the vector minus the fit's sums,
    null where a long can't hold it. ``identity_error`` is how far the
    measured covariance of the whitened fit is from the identity.

    Rows whose vector is null, has null or non-finite entries or another
    length than most are left out; repeated rows stay. There are as many
    components as directions in which the vectors differ, ``components`` at
    most: none for fewer than two different vectors.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = F.size(v).cast("int") > 0
    usable &= ~F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.transform(v, lambda c: F.floor(c * steps).cast("long")).alias("x"))
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 1
    rows = rows.where(F.size("x") == width)
    fit = shared_table(rows.select("x").distinct(), "whitening-fit")

    n = fit.count()
    sums = _total(fit, lambda x: x.sum(axis=0), (width,)) if n else np.zeros(width, np.int64)
    mean = sums / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = _total(fit, products, (width, width)) / n if n > 1 else np.zeros((width, width))
    values, directions = leading_components(covariance, components)
    trace = float(np.trace(covariance))
    real = values > width * EPS * trace
    values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    explained = (values / trace).tolist() if len(values) else []
    kept = len(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return (w.T @ w).ravel()

    error = float(np.abs(_total(fit, whitened_products, (kept, kept)) / n - np.eye(kept)).max()) if kept else 0.0

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                part = batch.slice(low, ROWS)
                x = _matrix(part.column("x"))
                w = (x - mean) @ scaled
                offsets = pa.array(np.arange(len(x) + 1) * kept, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(deviations(x, n, sums), pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(w.ravel()))],
                    names=["id", "deviation", "whitened"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(whiten, f"id {kind}, deviation long, whitened array<double>").select(
        F.col("id").alias(id_col),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None] | np.ndarray:
    """Exact sums of squares of ``n * x - sums`` per row; None beyond 63 bits."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest * largest * x.shape[1] < 1 << 63:
        return ((n * x - sums) ** 2).sum(axis=1)
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [int(d) if d < 1 << 63 else None for d in exact]
