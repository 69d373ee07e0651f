"""Nearest neighbours by an adaptive scan over vector dimensions.

Vectors are grouped into lists around k-means centres, and a query scans the
lists nearest to it. After a random rotation any few dimensions estimate the
whole distance, so the scan adds up column blocks and abandons a candidate as
soon as a test on its partial distance says that it can't be among the best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.tables import labelled_sample, per_batch, settled, small

#: Vectors that the centres are fitted on, at most (give or take a few per cent).
SAMPLE_ROWS = 20_000
LIST_ROWS = 1_000
MOST_LISTS = 512
#: Candidates and queries that one task scans together, at most on average.
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 2_000
COLUMN_BLOCK = 16
SCAN_ROWS = 1_024
#: How sure the test is before it abandons a candidate; larger keeps more.
CAUTION = 2.1


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has finite numbers alone, not all 0."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vectors.filter(F.col(column).isNotNull() & F.forall(column, finite)
                          & F.exists(column, lambda x: x != 0))


def common_length(vectors: DataFrame, column: str) -> int:
    """The most frequent length of the vectors (ties: the shortest), 0 without any."""
    size = (vectors.groupBy(F.size(column).alias("size")).count()
            .orderBy(F.desc("count"), "size").first())
    return size["size"] if size else 0


def _matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Plain k-means; starts from evenly spread rows of the sample."""
    centres = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
    for _ in range(rounds):
        near = _distances(sample, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        counts = np.bincount(near, minlength=lists)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant per row."""
    return (centres ** 2).sum(1) - 2 * rows @ centres.T


def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def adaptive_scan(query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Indexes of about the ``k`` rows nearest to ``query``, both already rotated."""
    size = rows.shape[1]
    best, at = np.zeros(0), np.zeros(0, np.int64)
    for start in range(0, len(rows), SCAN_ROWS):
        alive = np.arange(start, min(start + SCAN_ROWS, len(rows)))
        limit = best[-1] if len(best) == k else np.inf
        far = np.zeros(len(alive))
        for column in range(0, size, COLUMN_BLOCK):
            end = min(column + COLUMN_BLOCK, size)
            far += ((rows[alive, column:end] - query[column:end]) ** 2).sum(1)
            slack = (1 + CAUTION / np.sqrt(end)) ** 2 if end < size else 1
            keep = far * (size / end) <= limit * slack
            alive, far = alive[keep], far[keep]
        best, at = np.concatenate([best, far]), np.concatenate([at, alive])
        order = np.lexsort((at, best))[:k]
        best, at = best[order], at[order]
    return at


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, probe: float = 0.75,
                    least_probed: int = 16) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of each query.

    Both tables have ``vec_id, embedding``. A query never finds its own id;
    ``score`` is the Euclidean distance in double precision, ties go to the
    smaller id. ``probe`` is the share of lists that a query scans (at least
    ``least_probed``). Vectors that are NULL, all zero, of another length than
    most of ``vectors``, or hold a NULL or a number that isn't finite take no part; repeated
    rows are neighbours of their own.
    """
    def clean(table: DataFrame) -> DataFrame:
        return usable(table.select(F.col("vec_id").cast("long"), "embedding"), "embedding")

    rows, asked = clean(vectors), clean(queries)
    same_length = F.size("embedding") == common_length(rows, "embedding")
    rows, asked = rows.filter(same_length), asked.filter(same_length).dropDuplicates(["vec_id"])
    total = rows.count()
    schema = "query_id long, rank int, vec_id long, score double"
    sample = labelled_sample(rows, "vec_id", SAMPLE_ROWS).orderBy("vec_id").toPandas()
    if not total or sample.empty:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = np.array(sample["embedding"].tolist(), float)
    lists = int(np.clip(total // LIST_ROWS, 1, min(MOST_LISTS, len(sample))))
    centres = fit_centres(sample, lists)
    probed = min(lists, max(least_probed, round(probe * lists)))

    def near(count: int):
        def assign(batch: pa.RecordBatch):
            far = _distances(_matrix(batch.column("embedding")), centres)
            chosen = np.argsort(far, 1, kind="stable")[:, :count]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(chosen), pa.list_(pa.int64()))],
                names=["vec_id", "embedding", "lists"])
        return assign

    kind = rows.schema["embedding"].dataType.simpleString()
    found = f"vec_id long, embedding {kind}, lists array<long>"
    placed = settled(per_batch(rows, near(1), found).withColumn("list", F.col("lists")[0]).drop("lists"))
    asked = settled(per_batch(asked, near(probed), found).withColumn("list", F.explode("lists"))
                    .drop("lists"))

    def parts(table: DataFrame, most: int, name: str) -> DataFrame:
        return table.groupBy("list").agg(F.ceil(F.count("*") / most).alias(name))

    sizes = small(settled(parts(placed, BLOCK_ROWS, "row_parts").join(
        parts(asked, BLOCK_QUERIES, "query_parts"), "list")))

    def blocks(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to its own part, once for every part of the other side."""
        return (table.join(sizes, "list")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {other}s - 1)")))
                .select("list", "row_part", "query_part", "vec_id", "embedding"))

    turn = rotation(sample.shape[1])

    def scan(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(asked) and len(held):
            ids = held.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, plain = ids[order], _matrix(held.column("embedding"))[order]
            turned = plain @ turn
            for query, vector in zip(asked.column("vec_id").to_numpy(), _matrix(asked.column("embedding"))):
                own = slice(*np.searchsorted(ids, [query, query + 1]))
                rest = np.delete(np.arange(len(ids)), own) if own.stop > own.start else slice(None)
                at = adaptive_scan(vector @ turn, turned[rest], k)
                for i in (rest[at] if own.stop > own.start else at):
                    out.append((query, ids[i], np.sqrt(((plain[i] - vector) ** 2).sum())))
        columns = list(zip(*out)) or [[]] * 3
        return pa.table({name: pa.array(c, t) for name, c, t in zip(
            ("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    keys = ["list", "row_part", "query_part"]
    found = (blocks(asked, "query_part", "row_part").groupBy(*keys)
             .cogroup(blocks(placed, "row_part", "query_part").groupBy(*keys))
             .applyInArrow(scan, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
