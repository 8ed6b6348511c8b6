"""Exact search for the largest inner products.

Candidates are dealt into blocks by descending length.  Queries start with
the scores they reach among the longest vectors; a block is then searched only
as far as its lengths can still beat them.  Vectors are rotated so that their
first components carry most of the weight: products of those components plus
the Cauchy-Schwarz bound of the rest rule out most pairs before the full
product is taken.  The rotation is fitted to a bounded sample; it changes the
work to be done, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.llm.rows import map_rows

BLOCK_ROWS = 4096
QUERY_ROWS = 512
SAMPLE_ROWS = 4096
LEADING = 0.25
EXACT = 2.0 ** 53


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, values, length): components times ``scale``, rounded down.  Rows that can't be scored are left out."""
    values = F.transform(vector_column, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    square = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
            .select(F.col(id_column).cast("long").alias("id"), values.alias("values")).distinct()
            .withColumn("length", F.sqrt(square)))


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out


def _blocks(frame: DataFrame, width: int, size: int) -> DataFrame:
    """Rows packed into blocks of up to ``size``, in the order of their partition."""

    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        part: list[tuple] = []
        for row in rows:
            part.append(row)
            if len(part) == size:
                yield packed(part)
                part = []
        if part:
            yield packed(part)

    def packed(part: list[tuple]) -> tuple:
        ids, values, _ = zip(*part)
        return np.array(ids, np.int64).tobytes(), _matrix(list(values), width).tobytes()

    return map_rows(frame, blocks, "ids binary, vectors binary", chunk=4)


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products, by floating point where that is exact."""
    bound = np.abs(queries).max(initial=0) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if bound < EXACT:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    return queries @ candidates.T


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query number, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    ranked = query[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def search_block(query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 rotation: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, id, score) of the ``k`` best candidates per query that reach its floor."""
    lead = max(1, int(len(rotation) * LEADING))
    turned = vectors @ rotation
    rest = np.linalg.norm(turned[:, lead:], axis=1)
    lengths = np.linalg.norm(turned, axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, turned, rest, lengths = ids[order], vectors[order], turned[order], rest[order], lengths[order]
    for start in range(0, len(query_ids), QUERY_ROWS):
        part = slice(start, start + QUERY_ROWS)
        mine, least = queries[part] @ rotation, floor[part]
        size = np.linalg.norm(mine, axis=1)
        slack = 1e-9 * (1 + size.max(initial=0) * lengths.max(initial=0))
        reach = least[:, None] - slack
        long_enough = (size[:, None] * lengths[None, :] >= reach).any(axis=0)
        cut = len(ids) - int(np.argmax(long_enough[::-1])) if long_enough.any() else 0
        if not cut:
            continue
        bound = mine[:, :lead] @ turned[:cut, :lead].T + np.linalg.norm(mine[:, lead:], axis=1)[:, None] * rest[None, :cut]
        open_pairs = bound >= reach
        columns = np.flatnonzero(open_pairs.any(axis=0))
        scores = products(queries[part], vectors[columns])
        found = open_pairs[:, columns] & (scores >= least[:, None]) & (query_ids[part][:, None] != ids[columns][None, :])
        query, column = np.nonzero(found)
        if len(query):
            keep = best(query, ids[columns][column], scores[query, column], k)
            query, column = query[keep], column[keep]
            yield from zip(query_ids[part][query].tolist(), ids[columns][column].tolist(), scores[query, column].tolist())


def top_products(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of each query row.

    ``is_query`` is an SQL condition on ``id``.  Ties go to the smaller id; a
    query never finds its own id.  Vectors that are null or hold null or
    non-finite components, and rows without id, take no part; shorter vectors
    count as if filled up with zeros; repeated rows count once; other columns
    are ignored; an empty table gives no rows.
    """
    rows = stored(integer_vectors(vectors, id_column, vector_column, scale))
    width = max(rows.agg(F.max(F.size("values"))).first()[0] or 0, 1)
    sample = _matrix([r[0] for r in rows.select("values").limit(SAMPLE_ROWS).collect()], width).astype(np.float64)
    rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1].copy()
    longest = rows.orderBy(F.desc("length"), "id").limit(BLOCK_ROWS).select("id", "values").collect()
    head_ids, head = np.array([r[0] for r in longest], np.int64), _matrix([r[1] for r in longest], width)

    def with_floor(blocks: Iterator[tuple]) -> Iterator[tuple]:
        """Each query's k-th best score among the longest vectors: a result must reach it."""
        for number, ids, values in blocks:
            query_ids, queries = np.frombuffer(ids, np.int64), np.frombuffer(values, np.int64).reshape(-1, width)
            floor = np.full(len(query_ids), -np.inf)
            for start in range(0, len(query_ids), QUERY_ROWS):
                part = slice(start, start + QUERY_ROWS)
                scores = products(queries[part], head).astype(np.float64)
                scores[query_ids[part][:, None] == head_ids[None, :]] = -np.inf
                if len(head_ids) >= k:
                    floor[part] = np.partition(scores, len(head_ids) - k, axis=1)[:, len(head_ids) - k]
            yield number, ids, values, floor.tobytes()

    queries = _blocks(rows.where(is_query), width, BLOCK_ROWS).withColumn("number", F.monotonically_increasing_id())
    queries = stored(map_rows(queries.select("number", "ids", "vectors"), with_floor,
                              "number long, query_ids binary, queries binary, floor binary", chunk=4))
    ordered = rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    blocks = _blocks(ordered, width, BLOCK_ROWS)
    numbers = F.broadcast(queries.select("number"))  # one number for 4,096 queries
    pairs = blocks.crossJoin(numbers).join(queries, "number")

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        for query_ids, values, floor, ids, candidates in rows:
            yield from search_block(np.frombuffer(query_ids, np.int64), np.frombuffer(values, np.int64).reshape(-1, width),
                                    np.frombuffer(floor), np.frombuffer(ids, np.int64),
                                    np.frombuffer(candidates, np.int64).reshape(-1, width), rotation, k)

    found = map_rows(pairs.select("query_ids", "queries", "floor", "ids", "vectors"), search,
                     "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
