"""Nearest neighbours by one-bit codes of randomly rotated vectors.

A vector's code is the signs of its rotated coordinates, packed into bits, stored with two scalars: its
length and the code's inner product with the unit vector it stands for. From those follow an unbiased
estimate of its inner product with a query and an error bound. Only vectors whose bound leaves them a
place among the nearest found so far are computed again, in double precision, on the original values.

Every query meets every vector, in blocks: queries and vectors are dealt into groups of bounded size,
and a group of one meets a group of the other in one task, which returns each query's nearest only. No
cell of an index is left out, so recall depends on the bound alone, also on data without clusters.

Null and zero vectors and those with null or non-finite components take no part, nor do rows without a
vec_id. Vectors of different lengths never meet. Equal distances go to the smaller vec_id. Rows with a
repeated vec_id are separate vectors: each can be found, and each gets an answer if it is a query. An
empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeshelf.llm.text import map_batches, stored

TILE = 512
FOUND = "query_row bigint, query_id bigint, vec_row bigint, vec_id bigint, score double"


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed codes, lengths, and the codes' inner products with the unit vectors."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]) @ rotation(vectors.shape[1], seed).T
    return np.packbits(turned >= 0, axis=1), length, np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])


def encode_vectors(vectors: DataFrame, seed: int) -> DataFrame:
    """Row number, vec_id, dim, the vector's bytes, its code and the two scalars."""

    def make():
        def run(batch: dict) -> dict:
            out = {**batch, "v": [np.array(v).tobytes() for v in batch["v"]]}
            out |= {"dim": list(map(len, batch["v"]))} | {k: [None] * len(batch["v"]) for k in ("code", "length", "factor")}
            for dim in set(out["dim"]):
                at = [i for i, d in enumerate(out["dim"]) if d == dim]
                found = encode(np.array([batch["v"][i] for i in at]), seed)
                for i, code, length, factor in zip(at, *found):
                    out["code"][i], out["length"][i], out["factor"][i] = code.tobytes(), length, factor
            return out
        return run

    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null")
    sound = sound.where(~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
                        & F.exists("v", lambda x: x != 0))
    return map_batches(sound.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), "v"),
                       make, "row bigint, vec_id bigint, v binary, dim bigint, code binary, length double, factor double")


def nearest(vectors: DataFrame, is_query: "F.Column", k: int = 10, sigmas: float = 4.0, block_rows: int = 1 << 17,
            seed: int = 7) -> DataFrame:
    """query_id, rank, vec_id and score (the Euclidean distance) of each query's k nearest other rows.

    The bound lies `sigmas` deviations from the estimate. `block_rows` limits what one task holds.
    """
    coded = stored(encode_vectors(vectors, seed).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "codes")
    n, n_queries = coded.agg(F.count("*"), F.count_if("is_query")).first()
    # At least as many blocks as tasks can run at once, unless they would be tiny.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(math.ceil(n / block_rows), min(tasks, math.ceil(n / 4096)), 1)
    query_blocks = max(math.ceil(n_queries / block_rows), 1)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("row"), F.lit(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
                           ).withColumn(own, F.col(own).cast("int"))

    queries = dealt(coded.where("is_query").select("dim", "row", "vec_id", "v"), "asked", query_blocks, "block", blocks)
    stock = dealt(coded.drop("is_query"), "block", blocks, "asked", query_blocks)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = search_block(asked, held, k, sigmas, seed)
        return pa.table(dict(zip((c.split()[0] for c in FOUND.split(", ")), found)))

    keys = ("dim", "asked", "block")
    found = queries.groupBy(*keys).cogroup(stock.groupBy(*keys)).applyInArrow(search, FOUND)
    place = F.row_number().over(Window.partitionBy("query_row").orderBy("score", "vec_id", "vec_row"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_block(asked: pa.Table, held: pa.Table, k: int, sigmas: float, seed: int) -> list[np.ndarray]:
    """Row and id of the query, row and id of the vector, and distance, for the k nearest of one block."""
    out: list = [[np.empty(0, dtype=np.int64)] for _ in range(4)] + [[np.empty(0)]]
    if not asked.num_rows or not held.num_rows:
        return [c[0] for c in out]
    held = held.sort_by([("vec_id", "ascending"), ("row", "ascending")])  # so that a stable order settles ties
    dim = held["dim"][0].as_py()
    queries, vectors = matrix(asked["v"], np.float64), matrix(held["v"], np.float64)
    codes = matrix(held["code"], np.uint8)
    length, factor = held["length"].to_numpy(), held["factor"].to_numpy()
    rows, ids = held["row"].to_numpy(), held["vec_id"].to_numpy()
    bound = sigmas * np.sqrt(np.maximum(1 - factor ** 2, 0) / max(dim - 1, 1)) / factor
    for at in range(0, len(queries), TILE):
        query, query_row = queries[at:at + TILE], asked["row"].to_numpy()[at:at + TILE]
        size = np.linalg.norm(query, axis=1)
        turned = ((query / size[:, None]) @ rotation(dim, seed).T / math.sqrt(dim)).astype(np.float32)
        best = np.full((len(query), k), np.inf)
        place = np.full((len(query), k), -1)
        for start in range(0, len(vectors), 8 * TILE):
            part = slice(start, start + 8 * TILE)
            signs = np.unpackbits(codes[part], axis=1, count=dim).astype(np.float32) * 2 - 1
            cosine = np.minimum(turned @ signs.T / factor[part] + bound[part], 1)
            least = (1 - 1e-6) * (size[:, None] ** 2 + length[part] ** 2) - 2 * size[:, None] * length[part] * cosine
            least[query_row[:, None] == rows[part]] = np.inf
            for q, row in enumerate(least):
                # The vectors that look nearest come first, so that the limit is tight for the others.
                first = np.argpartition(row, k)[:k] if len(row) > k else np.arange(len(row))
                limit = best[q, -1]
                if np.isinf(limit) and len(row) > k:
                    limit = np.sort(distances(vectors[start + first[np.isfinite(row[first])]], query[q]))
                    limit = limit[-1] if len(limit) == k else np.inf
                near = np.flatnonzero((row <= limit ** 2) & np.isfinite(row))
                if len(near):
                    d = np.concatenate([best[q], distances(vectors[start + near], query[q])])
                    p = np.concatenate([place[q], start + near])
                    order = np.argsort(d, kind="stable")[:k]
                    best[q], place[q] = d[order], p[order]
        q, j = np.nonzero(place >= 0)
        p = place[q, j]
        for column, values in zip(out, (query_row[q], asked["vec_id"].to_numpy()[at + q], rows[p], ids[p], best[q, j])):
            column.append(values)
    return [np.concatenate(c) for c in out]


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)
