"""Whitening of embeddings: principal components with unit variance, from exact integer sums.

Entries are scaled to whole numbers. Each Arrow batch lays the bits of its
shifted entries out as planes, one for each dimension and bit, with 64 rows in a
word. The cross-product of two dimensions is then the sum over pairs of planes of
the bits set in both, weighted by the planes' powers of two. Batches add up as
integers, so the covariance is centred without any rounding and does not depend
on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.storage import stored

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
# Entries beyond this are refused: their squares could leave 38 digits when summed.
LARGEST = 2**45


def whole_numbers(vectors: pa.ListArray) -> np.ndarray:
    """Rows of floor(1024 c) + 100,000 for equally long vectors."""
    flat = np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64)
    return (np.floor(flat * SCALE).astype(np.int64) + OFFSET).reshape(len(vectors), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns of ``x``, summed over its rows, by popcounts of bit planes."""
    least = x.min(axis=0)
    shifted = (x - least).astype(np.uint64)
    n_bits = max(1, int(shifted.max()).bit_length())
    rows, dims = x.shape
    padded = np.zeros((dims, n_bits, -(-rows // 64) * 64), np.uint8)
    for bit in range(n_bits):
        padded[:, bit, :rows] = ((shifted >> np.uint64(bit)) & np.uint64(1)).T
    planes = np.packbits(padded, axis=2).view(np.uint64)
    # A row's product is below 2 ** (2 n_bits): sums that fit stay in machine words, others become Python's integers.
    kind = np.int64 if 2 * n_bits + rows.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(n_bits)], kind)
    out = np.zeros((dims, dims), kind)
    for i in range(dims):
        for bit in range(n_bits):
            both = np.bitwise_count(planes[i, bit] & planes[i:]).sum(axis=2, dtype=np.int64)
            out[i, i:] += weights[bit] * (both.astype(kind) @ weights)
    out = np.triu(out) + np.triu(out, 1).T
    # Undo the shift: x = shifted + least.
    sums, least = shifted.astype(object).sum(axis=0), least.astype(object)
    return out.astype(object) + np.outer(sums, least) + np.outer(least, sums) + rows * np.outer(least, least)


def _usable(vector: str) -> Column:
    """Whether a vector is there, has entries, and none of them is null, infinite or not a number."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))


def _sums(vectors: DataFrame, vector: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums and cross-products of the whole numbers, exact."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = whole_numbers(batch.column(0))
            # The count and the sums ride along as the row and column of a further dimension that is always 1.
            block = cross_products(np.column_stack([np.ones(len(x), np.int64), x]))
            total = block if total is None else total + block
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([
                pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])

    parts = vectors.select(vector).mapInArrow(summed, "i int, j int, total decimal(38,0)")
    cells = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((c["j"] for c in cells), default=0) + 1
    out = np.zeros((size, size), object)
    for i, j, total in cells:
        out[i, j] = out[j, i] = int(total)
    return int(out[0, 0]), out[0, 1:], out[1:, 1:]


def components(n: int, sums: np.ndarray, products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variances, unit vectors (as rows) and shares of the total variance, largest first.

    The covariance is centred as integers, n * products - sums x sums, before it becomes floating point.
    """
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[float(Fraction(int(v), n * n)) for v in row] for row in centred]).reshape(centred.shape)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    total = np.trace(covariance)
    values = np.where(values > max(total, 0) * len(values) * np.finfo(float).eps, values, 0)[order]
    return values, vectors[:, order].T, values / total if total > 0 else np.zeros(len(order))


def whitened(df: DataFrame, vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """Every usable row of ``df`` once for each component, with its whitened coordinate.

    The columns of ``df`` stay as they are in the struct ``row``; beside it come ``component`` (from 1, by falling
    variance), ``n`` (rows fitted), ``deviation`` (exact sum over dimensions of the squares of n * x - sum),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how far the
    covariance of all ``whitened`` is from the identity).

    Rows whose vector is null, empty, or holds null or non-finite entries are left out; repeated rows each count.
    A table without usable rows gives none. Vectors of different lengths, or entries beyond 2 ** 35, stop the
    job. A component without variance has null ``whitened``, as nothing can scale it.
    """
    rows = df.select(F.struct(*df.columns).alias("row"), F.col(vector).cast("array<double>").alias("vector")).where(
        _usable("vector"))
    shortest, longest, largest = rows.agg(
        F.min(F.size("vector")), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest} and {longest} entries")
    if (largest or 0) * SCALE > LARGEST:
        raise ValueError(f"an entry of {largest} is too large to be summed exactly")
    n, sums, products = _sums(rows, "vector")
    values, axes, shares = components(n, sums, products, most)
    alive = values > 0
    mean = np.array([float(Fraction(int(s), max(n, 1))) for s in sums])
    scaled = (axes[alive] / np.sqrt(values[alive])[:, None]).T

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column(1))
            # Machine words wherever the numbers fit, else Python's integers.
            kind = np.int64 if 2 * n * int(np.abs(x).max(initial=0)) < 2**62 else object
            apart = n * x.astype(kind) - sums.astype(kind)
            if int(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] >= 2**63:
                apart = apart.astype(object)
            coordinates = (x - mean) @ scaled
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([Decimal(int(v)) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0)),
                pa.array(list(coordinates), pa.list_(pa.float64()))], ["row", "deviation", "whitened"])

    kinds = T.StructType([rows.schema["row"], T.StructField("deviation", T.DecimalType(38, 0)),
                          T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    wide = stored(rows.mapInArrow(placed, kinds), "whitened")
    pairs = [(i, j) for i in range(int(alive.sum())) for j in range(i + 1)]
    measured = wide.agg(F.lit(0.0), *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max([abs((c or 0.0) - (i == j)) for (i, j), c in zip(pairs, measured[1:])], default=0.0)
    each = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.lit(float(share)).alias("explained"))
                     for i, share in enumerate(shares)]).cast("array<struct<component:int,explained:double>>")
    return wide.select("row", "deviation", "whitened", F.explode(each).alias("c")).select(
        "row", F.col("c.component").alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.get("whitened", F.col("c.component") - 1).alias("whitened"), F.col("c.explained").alias("explained"),
        F.lit(float(error)).alias("identity_error"))
