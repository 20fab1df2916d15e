"""Whitening of embedding vectors with Chebyshev-filtered subspace iteration.

Whitened vectors are projections on the strongest directions of the collection, each with
variance one and no correlation between them.  The directions are found without a covariance
matrix of all dimensions: a narrow block of candidate directions is multiplied by the
centred vectors again and again, in passes over the stored collection.  A Chebyshev
recurrence over such passes damps the part of the spectrum that isn't wanted.  The block is
then made orthogonal and rotated to its best directions, until their residuals certify them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abodeflow.llm.sums import tree_sum
from abodeflow.sources.workspace import written

# Passes of one Chebyshev sweep, and candidate directions for each wanted one.
DEGREE = 10
CANDIDATES = 4
# A direction q with variance e is certified when |Vq - eq| is at most this share of the
# largest variance; directions with a smaller share of variance than that have none.
RESIDUAL = 1e-13
MOST_SWEEPS = 500
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Whitener:
    """What a collection's vectors are whitened with.  All arrays are empty when it has no
    vectors; there are fewer directions than asked for when the vectors vary in fewer."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column each, of length one
    variances: np.ndarray  # falling
    total_variance: float
    identity_error: float  # largest entry of the whitened covariance minus the identity

    @property
    def projection(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    entry_ok = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & entry_ok, F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(lengths) and lengths.min() != lengths.max():
        raise ValueError(f"Vectors of different lengths: {lengths.min()} and {lengths.max()}")
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks of 64-bit floats, which later passes read without unpacking lists."""
    for batch in batches:
        rows = _matrix(batch.column(0))
        step = max(1, BLOCK_BYTES // max(1, 8 * rows.shape[1]))
        for k in range(0, len(rows), step):
            block = rows[k : k + step]
            yield pa.record_batch({"width": pa.array([block.shape[1]], pa.int32()), "block": pa.array([block.tobytes()], pa.binary())})


def _sum_blocks(blocks: DataFrame, branches: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``measure`` over all blocks of vectors; None without blocks."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        pairs = chain.from_iterable(zip(*batch.columns) for batch in batches)
        return sum(measure(np.frombuffer(block.as_buffer()).reshape(-1, width.as_py())) for width, block in pairs)

    return tree_sum(blocks, of_task, [branches])


class SpectrumProbe:
    """Lanczos steps on one vector that rides along in every pass.  They tell how low the
    spectrum reaches, which the filter needs to know to damp no more than it must."""

    def __init__(self, size: int, draw: np.random.Generator):
        self.basis = [_unit(draw.standard_normal(size))]
        self.diagonal: list[float] = []
        self.beside: list[float] = []

    @property
    def vector(self) -> np.ndarray:
        return self.basis[-1]

    def take(self, product: np.ndarray) -> None:
        if len(self.diagonal) == len(self.basis):
            return  # the basis spans all that it can reach
        self.diagonal.append(float(self.vector @ product))
        for _ in range(2):
            for known in self.basis:
                product = product - (known @ product) * known
        rest = float(np.linalg.norm(product))
        self.beside.append(rest)
        if rest > RESIDUAL * max(self.diagonal) and len(self.basis) < len(product):
            self.basis.append(product / rest)

    def lowest(self) -> float:
        inner = self.beside[:-1]
        values, vectors = np.linalg.eigh(np.diag(self.diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
        return max(0.0, float(values[0] - self.beside[-1] * abs(vectors[-1, 0])))


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def strongest_directions(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors (columns) of a
    positive semidefinite matrix of ``size`` rows that is known by its products only."""
    draw = np.random.default_rng(seed)
    probe = SpectrumProbe(size, draw)

    def product_of(block: np.ndarray) -> np.ndarray:
        both = multiply(np.column_stack([block, probe.vector]))
        probe.take(both[:, -1])
        return both[:, :-1]

    block = draw.standard_normal((size, min(size, CANDIDATES * wanted)))
    before = np.inf
    for _ in range(MOST_SWEEPS):
        block, _ = np.linalg.qr(block)
        product = product_of(block)
        small = block.T @ product
        values, rotation = np.linalg.eigh((small + small.T) / 2)
        values, rotation = values[::-1], rotation[:, ::-1]
        block, product = block @ rotation, product @ rotation
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        # Certified, or as near as the rounding of the passes lets it come.
        if residual <= RESIDUAL * values[0] or before < 1e-11 * values[0] and residual > before / 2:
            return values[:wanted], block[:, :wanted]
        before = residual
        low, high = min(probe.lowest(), values[-1]), values[-1]
        centre, reach = (high + low) / 2, max((high - low) / 2, 1e-6 * values[0])
        # Chebyshev polynomials of (V - centre) / reach, scaled to one at the largest value.
        first = scale = reach / (values[0] - centre)
        last, block = block, (product - centre * block) * (scale / reach)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            last, block = block, (product_of(block) - centre * block) * (2 * following / reach) - last * (scale * following)
            scale = following
    raise ArithmeticError(f"The strongest directions are not certified after {MOST_SWEEPS} sweeps; residual {residual:.1e}")


def learn_whitener(vectors: DataFrame, components: int = 8) -> Whitener:
    """Fits up to ``components`` directions to the only column of ``vectors``, arrays of one
    length without nulls.  Sums of whole numbers are exact up to 2^53."""
    blocks = written(vectors.mapInArrow(_packed, "width int, block binary"), "embedding_blocks")
    summed = partial(_sum_blocks, blocks, math.isqrt(blocks.count()) + 1)
    counted = summed(lambda rows: np.concatenate([[len(rows)], rows.sum(axis=0)]))
    if counted is None:
        return Whitener(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    n, sums = counted[0], counted[1:]
    mean, size = sums / n, len(sums)
    total = float(summed(lambda rows: np.array([np.square(rows - mean).sum()]))[0]) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def centred(rows: np.ndarray) -> np.ndarray:
            own = rows - mean
            return (own.T @ (own @ block)).ravel()

        return summed(centred).reshape(size, -1) / n

    if not total:
        return Whitener(int(n), sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    values, directions = strongest_directions(multiply, size, min(components, size))
    varied = values > 1e-12 * values[0]
    values, directions = values[varied], directions[:, varied]
    projection = directions / np.sqrt(values)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ projection
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = summed(moments) / n
    means, squares = found[: len(values)], found[len(values) :].reshape(len(values), -1)
    error = np.abs(squares - np.outer(means, means) - np.eye(len(values))).max()
    return Whitener(int(n), sums, directions, values, total, float(error))


def whiten(vector: Column, whitener: Whitener) -> Column:
    """The whitened coordinates of a vector, one for each direction; null for null."""
    mean, projection = whitener.sums / max(whitener.n, 1), whitener.projection

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        there = vectors.drop_null()
        white = (_matrix(there) - mean) @ projection if len(there) else np.zeros((0, projection.shape[1]))
        sizes = np.where(vectors.is_valid().to_numpy(zero_copy_only=False), projection.shape[1], 0)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), type=pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(white.ravel()), mask=vectors.is_null())

    return project(vector)


def whiten_embeddings(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of the vectors in ``embedding``, by ``vec_id``, in whole steps of
    1/1024 counted from -100000.

    Vectors that are null or empty or hold a null, NaN or infinite entry have no rows, and
    count for nothing.  Every other row counts, repeated ones too, and has a row for each component.
    ``deviation`` is a vector's squared distance from the mean times the squared number of
    vectors, exact; null if that is over 64 bits.  A collection whose vectors are all equal
    has no components and so no rows.  Vectors of different lengths are an error.  Other columns of ``embeddings`` are not read.
    """
    steps = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 1024) + 100000).cast("long"))
    kept = embeddings.where(usable(F.col("embedding"))).select("vec_id", steps.alias("x"))
    whitener = learn_whitener(kept.select(F.col("x").cast("array<double>").alias("x")), components)
    n = F.lit(whitener.n).cast("long")
    sums = F.array(*[F.lit(int(s)).cast("long") for s in whitener.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    shares = F.array(*[F.lit(float(v / whitener.total_variance)) for v in whitener.variances]).cast("array<double>")
    white = kept.select("vec_id", deviation.alias("deviation"), F.posexplode(whiten(F.col("x").cast("array<double>"), whitener)).alias("place", "whitened"))
    return white.select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(whitener.identity_error).alias("identity_error"))
