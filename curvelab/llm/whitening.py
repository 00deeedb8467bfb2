"""Whitens embedding vectors: projects them on their principal components and
scales each component to variance one.

Vectors are turned into whole numbers first, so that sums and squared
deviations are exact.  Centred rows are packed into the blocks of a distributed
matrix; its transpose times itself is the scatter matrix, which is as small as
the vectors are short, so its eigenvectors are found in the driver.  A second
distributed product projects the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from curvelab.session import cut_lineage

#: Numbers in one block of the distributed matrix, 4 MB as doubles.
BLOCK_VALUES = 1 << 19
#: Larger values could not be summed in 64 bits.
_LARGEST = float(1 << 40)
_AT = StructType([StructField("_1", LongType()), StructField("_2", LongType())])
_MATRIX = pa.struct([
    ("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())),
    ("rowIndices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_()),
])


def fixed_point(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """A vector as whole numbers, floor(``scale`` * c) + ``offset``; NULL if it
    is NULL, empty or holds a value that is NULL, not finite or beyond 2**40."""
    scaled = F.transform(vector.cast("array<double>"), lambda c: c * scale)
    fits = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST)
    return F.when((F.size(scaled) > 0) & F.forall(scaled, fits), F.transform(scaled, lambda c: F.floor(c) + offset))


def _matrices(values: list[np.ndarray]) -> pa.Array:
    """Arrays of rows as the dense matrices of Spark's linear algebra."""
    flat = pa.array(np.concatenate([v.ravel() for v in values]))
    ends = np.append(0, np.cumsum([v.size for v in values])).astype(np.int32)
    n = len(values)
    return pa.StructArray.from_arrays([
        pa.array(np.ones(n, np.int8)), pa.array([v.shape[0] for v in values], pa.int32()), pa.array([v.shape[1] for v in values], pa.int32()),
        pa.nulls(n, pa.list_(pa.int32())), pa.nulls(n, pa.list_(pa.int32())), pa.ListArray.from_arrays(pa.array(ends), flat),
        pa.array(np.ones(n, bool)),
    ], fields=list(_MATRIX))


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))


def _centred_blocks(n: int, sums: np.ndarray, per_block: int):
    """A function from batches of rows (``id``, ``x``) to blocks of centred rows."""
    def deviations(rows: np.ndarray) -> np.ndarray:
        """Squared distance of n * x from the sums; -1 beyond 64 bits."""
        off = rows * n - sums
        if len(off) and len(sums) * float(np.abs(off).max()) ** 2 < 2.0**62:
            return (off * off).sum(1)
        exact = (off.astype(object) ** 2).sum(1)
        return np.array([v if v < 1 << 63 else -1 for v in exact], np.int64)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, x = batch["id"], batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums))
            for start in range(0, len(x), per_block):
                rows = x[start : start + per_block]
                centred = (rows * n - sums) / n
                own = ids.slice(start, len(rows))
                yield pa.record_batch([
                    pa.array([part], pa.int32()), pa.array([place], pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), _lists([deviations(rows)]), _matrices([centred]),
                ], names=["part", "place", "ids", "deviations", "m"])
                place += 1

    return blocks


def _block_matrix(blocks: DataFrame, height: int, width: int, down: int, across: int) -> BlockMatrix:
    """Rows (``at``, ``m``) as a distributed matrix of ``down`` times ``across``
    blocks.  Blocks may be missing or hold fewer rows than ``height``: products
    only pair blocks that hold the same rows."""
    made = callMLlibFunc("createBlockMatrix", blocks, height, width, down * height, across * width)
    return BlockMatrix(made, height, width)


def _scatter(blocks: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose of a matrix of one block column times the matrix, summed
    in ``splits`` tasks."""
    right = blocks._java_matrix_wrapper._java_model
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", right, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whitening_axes(scatter: np.ndarray, n: int, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Axes that whiten, as columns, the eigenvalues and their shares of the
    total variance, by falling eigenvalue.

    The entry of largest size of an axis is positive.  A component without
    variance cannot be whitened: its axis is NaN.
    """
    values, vectors = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    values, vectors = values[::-1], vectors[:, ::-1]
    total = values.clip(0).sum()
    values, vectors = values[:components], vectors[:, :components]
    peak = np.abs(vectors).argmax(0)
    vectors = vectors * np.sign(vectors[peak, np.arange(len(values))])
    flat = values <= total * len(scatter) * np.finfo(float).eps
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(flat, np.nan, vectors / np.sqrt(values)), values, values.clip(0) / total


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the values and of their products over the blocks ``m`` of a task."""
    total = None
    for batch in batches:
        for m in batch["m"]:
            y = _dense(m)
            y = np.column_stack([np.ones(len(y)), y])
            total = y.T @ y if total is None else total + y.T @ y
    if total is not None:
        yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], names=["at", "v"])


def _dense(m: pa.StructScalar) -> np.ndarray:
    values = m["values"].values.to_numpy()
    shape = m["numRows"].as_py(), m["numCols"].as_py()
    return values.reshape(shape) if m["isTransposed"].as_py() else values.reshape(shape[::-1]).T


def _identity_error(projected: DataFrame, n: int) -> float | None:
    """The largest entry, by size, of the covariance of the whitened rows minus
    the identity; components without variance do not count."""
    sums = projected.mapInArrow(_moments, "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").collect()
    moments = np.array([r.v for r in sums]).reshape(math.isqrt(len(sums)), -1)
    mean = moments[0, 1:] / n
    error = np.abs(moments[1:, 1:] / n - np.outer(mean, mean) - np.eye(len(mean)))
    return None if np.isnan(error).all() else float(np.nanmax(error))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The first ``components`` whitened components of every vector.

    ``vectors`` holds ``id`` and ``x``, an array of whole numbers (see
    :func:`fixed_point`).  Rows without ``x`` are left out, and so are those
    of another length than the most common one (of two, the longer).  Rows
    with equal or no ids are whitened each; other columns are ignored.

    Returns for each row and component: ``id``, ``component`` from 1 by falling
    variance, ``n`` (the vectors fitted), ``deviation`` (the squared distance of
    n * x from the sum of all x; NULL beyond 64 bits), ``whitened`` (NULL for a
    component without variance), ``explained`` (its share of all variance, NULL
    if there is none) and ``identity_error``, how far the covariance of the
    result is from the identity.
    """
    spark = vectors.sparkSession
    schema = "id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    vectors = vectors.select(F.col("id").cast("bigint").alias("id"), F.col("x").cast("array<bigint>").alias("x")).where(F.size("x") > 0)
    widths = vectors.groupBy(F.size("x").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    width, n = common
    vectors = vectors.where(F.size("x") == width)
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    sums = np.array([r.s for r in sums], np.int64)

    # Written once, as both products and the result read the blocks.
    height = max(1, BLOCK_VALUES // width)
    fields = [StructField("part", IntegerType()), StructField("place", IntegerType())]
    fields += [StructField(name, ArrayType(LongType())) for name in ("ids", "deviations")] + [StructField("m", MatrixUDT())]
    blocks = cut_lineage(vectors.mapInArrow(_centred_blocks(n, sums, height), StructType(fields)))
    parts, places, count = blocks.agg(F.max("part") + 1, F.max("place") + 1, F.count(F.lit(1))).first()
    places_in_all = parts * places
    number = (F.col("part") * F.lit(places) + F.col("place")).cast("bigint")
    at = lambda row, column: F.struct(row.cast("bigint").alias("_1"), column.cast("bigint").alias("_2")).alias("at")
    scatter = _scatter(_block_matrix(blocks.select(at(number, F.lit(0)), "m"), height, width, places_in_all, 1), count)
    axes, _, explained = whitening_axes(scatter, n, components)

    # Products are dealt to tasks by row and column of their blocks, so the
    # blocks are laid out in a square, with the axes on the diagonal.
    side = math.isqrt(places_in_all - 1) + 1
    square = _block_matrix(blocks.select(at(F.floor(number / side), number % side), "m"), height, width, side, side)

    def diagonal(batches):
        for batch in batches:
            for i in batch["id"].to_pylist():
                yield pa.record_batch([pa.array([{"_1": i, "_2": i}]), _matrices([axes])], names=["at", "m"])

    diagonal_blocks = spark.range(side).mapInArrow(diagonal, StructType([StructField("at", _AT), StructField("m", MatrixUDT())]))
    axes_matrix = _block_matrix(diagonal_blocks, width, axes.shape[1], side, side)
    projected = callMLlibFunc("getMatrixBlocks", square.multiply(axes_matrix)._java_matrix_wrapper._java_model)
    projected = cut_lineage(projected.toDF("at", "m").select("at.*", "m").toDF("row", "column", "m"))
    error = _identity_error(projected.select("m"), n)

    def rows(batches):
        for batch in batches:
            for ids, deviation, m in zip(batch["ids"], batch["deviations"], batch["m"]):
                y = _dense(m)
                k = y.shape[1]
                flat, deviation = y.ravel(), np.repeat(deviation.values.to_numpy(), k)
                share = np.tile(explained, len(y))
                yield pa.record_batch([
                    ids.values.take(pa.array(np.repeat(np.arange(len(y)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(y))),
                    pa.array(np.full(y.size, n)), pa.array(deviation, mask=deviation < 0), pa.array(flat, mask=np.isnan(flat)),
                    pa.array(share, mask=np.isnan(share)), pa.array(np.full(y.size, error or 0.0), mask=np.full(y.size, error is None)),
                ], names=schema.replace(",", "").split()[::2])

    described = blocks.select(number.alias("number"), "ids", "deviations")
    placed = projected.select((F.col("row") * side + F.col("column")).alias("number"), "m")
    return described.join(placed, "number").select("ids", "deviations", "m").mapInArrow(rows, schema)
