"""Whitening of integer vectors: leading principal components, scaled to unit variance.

The components come from a subspace iteration with a Chebyshev filter. Each step multiplies the block Q by
the covariance in one pass over the distributed rows, as XᵀXQ with centred X, so the covariance
itself is never built. The polynomial of several passes grows fast on the wanted end of the
spectrum and stays small on the rest. Orthogonalising (QR) and solving the small projected problem
(Rayleigh-Ritz) then gives better vectors, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import written

#: Vectors in one block of the table that the passes read.
BLOCK_ROWS = 4096


@dataclass
class Components:
    """``axes`` has a unit component in each column, by falling ``variances``; their rows' mean is ``sums / n``."""

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    axes: np.ndarray
    identity_error: float


def _centred(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``block`` less the mean: exact in whole numbers, then divided once."""
    return (n * block - sums) / n


def _matrix(values: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _added_up(blocks: DataFrame, width: int, one: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the matrix, ``width`` wide, that ``one`` makes of each; Spark adds up the rows."""

    names = [f"c{i}" for i in range(width)]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for packed, rows in zip(batch["vectors"], batch["rows"]):
                own = one(np.frombuffer(packed, np.int64).reshape(rows, -1))
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame(total, columns=names).rename_axis("row").reset_index()

    parts = blocks.mapInPandas(partial, ", ".join(["row long", *(f"{c} {kind}" for c in names)]))
    rows = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    return rows.sort_values("row")[names].to_numpy()


def _in_blocks(rows: DataFrame) -> DataFrame:
    """The vectors in blocks of up to ``BLOCK_ROWS``, packed as 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = _matrix(batch.column("x").slice(at, BLOCK_ROWS))
                yield pa.RecordBatch.from_pydict({"vectors": [block.tobytes()], "rows": [len(block)]})

    return rows.mapInArrow(pack, "vectors binary, rows long")


def leading_components(
    vectors: DataFrame, k: int = 16, spare: int = 16, degree: int = 8, tolerance: float = 1e-12, most_rounds: int = 50
) -> Components | None:
    """The ``k`` leading principal components of ``vectors`` (``x array<long>``, equal lengths); None without rows.

    Each distinct vector counts once. ``spare``: further vectors that the iteration carries along, which
    widens the gap between the wanted spectrum and what the filter damps. ``degree``: passes over the
    data per round. The iteration ends when the residual of each component, over the distance to the
    nearest other variance, bounds its angle to the true one by ``tolerance``, or when residuals are
    down to rounding (equal variances leave the direction open). Components without variance are
    left out. The largest entry of each component is positive.
    """
    blocks = written(_in_blocks(vectors.select("x").distinct()), "vector-blocks")
    n = blocks.agg(F.sum("rows")).first()[0]
    if not n:
        return None
    sums = _added_up(blocks, 1, lambda block: block.sum(axis=0)[:, None], "long")[:, 0]
    dims = len(sums)

    def times(q: np.ndarray) -> np.ndarray:
        """The covariance times ``q``: one pass."""

        def one(block: np.ndarray) -> np.ndarray:
            x = _centred(block, n, sums)
            return x.T @ (x @ q)

        return _added_up(blocks, q.shape[1], one) / n

    total = _added_up(blocks, 1, lambda block: (_centred(block, n, sums) ** 2).sum(axis=0)[:, None]).sum() / n
    width, k = min(dims, k + spare), min(dims, k)
    q = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, width)))[0]
    for _ in range(most_rounds):
        product = times(q)
        variances, turn = np.linalg.eigh(q.T @ product)
        variances, turn = variances[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residual = np.linalg.norm(product - q * variances, axis=0)[:k]
        gaps = np.abs(variances[:k, None] - variances)
        gaps[range(k), range(k)] = np.inf
        certain = (residual <= tolerance * gaps.min(axis=1)).all() or residual.max() <= 1e-15 * dims * variances[0]
        if width == dims or certain:
            break
        q = _filtered(times, q, product, variances, degree)
    else:
        raise RuntimeError(f"components are not certain after {most_rounds} rounds of {degree} passes")
    kept = variances[:k] > 1e-12 * total
    variances, axes = variances[:k][kept], q[:, :k][:, kept]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])

    def squared(block: np.ndarray) -> np.ndarray:
        white = _centred(block, n, sums) @ (axes / np.sqrt(variances))
        return white.T @ white

    error = np.abs(_added_up(blocks, len(variances), squared) / n - np.eye(len(variances))).max() if kept.any() else 0.0
    return Components(int(n), sums, float(total), variances, axes, float(error))


def _filtered(times: Callable, q: np.ndarray, product: np.ndarray, variances: np.ndarray, degree: int) -> np.ndarray:
    """An orthonormal basis of T(V)q, where the Chebyshev polynomial T is small between 0 and the least of ``variances``.

    The recurrence is scaled so that T is 1 at the largest variance and nothing overflows.
    """
    half = max(variances[-1], 1e-12 * variances[0]) / 2
    first = scale = half / (variances[0] - half)
    before, now = q, (product - half * q) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return np.linalg.qr(now)[0]


def whiten_vectors(vectors: DataFrame, k: int = 16) -> DataFrame:
    """Project ``vectors`` (``vec_id, x array<long>``) on their ``k`` leading components, scaled to unit variance.

    Returns one row per vector: ``vec_id, n, deviation, whitened, explained, identity_error``. ``n`` is the number of
    distinct vectors, which the components are fitted to. ``deviation`` is the exact sum of ``(n*x - sums)^2``,
    a decimal. ``whitened`` and ``explained`` hold one value per component, by falling variance: the projection, and
    the component's share of all variance. ``identity_error`` is the largest entry by which the covariance of the
    whitened distinct vectors differs from the identity.

    Null vectors and those with null entries are left out; where lengths differ, so are those without the most
    frequent length (ties: the shorter). Repeated rows and ids stay. Constant directions have no component, so equal vectors get
    empty arrays. Other columns are ignored.
    """
    usable = vectors.select("vec_id", "x").where(F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0))
    lengths = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size("x") == (lengths["length"] if lengths else 0))
    found = leading_components(usable, k)
    schema = (
        f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, n long, deviation decimal(38,0), "
        "whitened array<double>, explained array<double>, identity_error double"
    )
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = found.axes / np.sqrt(found.variances)
    explained = (found.variances / found.total_variance).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            away = found.n * x - found.sums
            largest = int(np.abs(away).max(initial=0))
            if largest**2 * away.shape[1] < 2**63:
                deviation = pa.array((away**2).sum(axis=1))
            else:  # too large for 64 bits
                deviation = pa.array([Decimal(sum(v * v for v in row)) for row in away.tolist()])
            white = (away / found.n) @ scaled
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(np.full(len(x), found.n)),
                    deviation.cast(pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(offsets, pa.array(white.ravel())),
                    pa.array([explained] * len(x), pa.list_(pa.float64())),
                    pa.array(np.full(len(x), found.identity_error)),
                ],
                names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(project, schema)
