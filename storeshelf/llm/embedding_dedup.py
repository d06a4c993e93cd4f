"""Near-duplicate embeddings by randomised-rotation binary codes.

Every vector is normalised, rotated at random and coded by the signs of its coordinates, with a
correction factor: the code's inner product with the vector it stands for. From codes and factors
follow unbiased estimates of inner products, with confidence bounds. Pairs whose bounds lie clearly
below the threshold are dropped; all others are computed again in double precision.

Candidates share a band of code bits in one of many bands, so the number of compared pairs follows the
number of vectors. Bands widen with the table; their number is set so that a pair right at the
threshold is missed with a probability of `miss` at most, closer pairs far less. A band shared by many
vectors is cut into tiles compared two at a time, so no task holds a large group, and each pair counts
in the first band that it shares.

Null and zero vectors and those with null or non-finite components link with nothing. Rows with a
repeated vec_id count as separate vectors of one component.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshelf.llm.components import connected_components
from storeshelf.llm.text import map_batches, stored

TILE = 1024


def embedding_groups(vectors: DataFrame, threshold: float = 0.9, miss: float = 0.02, seed: int = 7) -> DataFrame:
    """vec_id, n_links, component_id and kept, one row per input row."""
    rows = stored(vectors.select("vec_id", F.col("embedding").alias("v"))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    kind = "<f4" if "float" in rows.schema["v"].dataType.simpleString() else "<f8"
    sound = rows.where(F.size("v") > 0).where(~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)))
    sound = sound.where(F.exists("v", lambda x: x != 0))
    n, width = sound.agg(F.count("*"), F.max(F.size("v"))).first()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    band_bits = max(4, min(48, round(math.log2(n / 256 + 1))))
    agree = (1 - math.acos(threshold) / math.pi) ** band_bits
    bands = math.ceil(math.log(miss) / math.log(1 - agree))
    coded = stored(map_batches(sound.select("row", "vec_id", F.col("v").cast("array<double>").alias("v")), lambda: _coder(bands, band_bits, seed, kind),
                               "row bigint, vec_id bigint, dim bigint, v binary, keys array<bigint>"), "codes")
    keyed = coded.select("row", "dim", F.posexplode("keys").alias("band", "key"))
    sizes = keyed.groupBy("dim", "band", "key").agg(F.ceil(F.count("*") / TILE).alias("tiles"), F.count("*").alias("n"))
    sizes = stored(sizes.where("n > 1").drop("n"), "bands")
    tile = F.pmod(F.xxhash64("row"), F.col("tiles"))
    placed = (coded.select("*", F.posexplode("keys").alias("band", "key"))
              .join(sizes, ["dim", "band", "key"]).withColumn("tile", tile)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
              .withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other")))
    groups = placed.groupBy("dim", "band", "key", "first", "second").agg(
        F.collect_list(F.struct("row", "vec_id", "v", "keys", "tile")).alias("members"))
    found = stored(map_batches(groups.select("band", "first", "second", "members"), lambda: _comparer(threshold, seed, kind),
                               "row bigint, links bigint, a bigint, b bigint"), "pairs")
    links = found.where("row is not null").groupBy("row").agg(F.sum("links").alias("n_links"))
    named = connected_components(found.where("a is not null").select("a", "b"))
    return (rows.join(links, "row", "left").join(named, rows["vec_id"] == named["node"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def rotation(dim: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Signs (-1 or 1) of the rotated unit vectors, and the codes' inner products with them."""
    turned = unit @ rotation(unit.shape[1], seed).T
    signs = np.where(turned >= 0, 1.0, -1.0)
    return signs, np.abs(turned).sum(axis=1) / math.sqrt(unit.shape[1])


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _coder(bands: int, band_bits: int, seed: int, kind: str):
    def code(batch: dict) -> dict:
        keys: list = [None] * len(batch["row"])
        by_dim: dict[int, list[int]] = {}
        for i, v in enumerate(batch["v"]):
            by_dim.setdefault(len(v), []).append(i)
        for dim, rows in by_dim.items():
            unit = _unit([batch["v"][i] for i in rows])
            # As many rotations as the bands need bits; each band takes bits of its own.
            signs = np.hstack([encode(unit, seed + 1 + r)[0] for r in range(math.ceil(bands * band_bits / dim))]) > 0
            bits = signs[:, :bands * band_bits].reshape(len(rows), bands, band_bits)
            for i, k in zip(rows, (bits << np.arange(band_bits)).sum(axis=2).tolist()):
                keys[i] = k
        return {"row": batch["row"], "vec_id": batch["vec_id"], "dim": list(map(len, batch["v"])),
                "v": [np.array(v, dtype=kind).tobytes() for v in batch["v"]], "keys": keys}
    return code


def _comparer(threshold: float, seed: int, kind: str):
    def compare(batch: dict) -> dict:
        out: dict = {"row": [], "links": [], "a": [], "b": []}
        for band, first, second, members in zip(batch["band"], batch["first"], batch["second"], batch["members"]):
            linked = near_pairs(_unit([np.frombuffer(m["v"], dtype=kind) for m in members]), threshold, seed)
            ids = np.array([m["vec_id"] if m["vec_id"] is not None else -1 for m in members])
            tiles = np.array([m["tile"] for m in members])
            i, j = np.nonzero(np.triu(linked, 1))
            if first != second:  # pairs inside one tile are compared where it meets itself
                apart = tiles[i] != tiles[j]
                i, j = i[apart], j[apart]
            keys = np.array([m["keys"] for m in members])
            new = ~(keys[i, :band] == keys[j, :band]).any(axis=1)
            counts = np.bincount(np.concatenate([i[new], j[new]]), minlength=len(members))
            names = np.arange(len(members))
            while True:  # the smallest member that each one is connected with
                lower = names.copy()
                np.minimum.at(lower, i, names[j])
                np.minimum.at(lower, j, names[i])
                if (lower == names).all():
                    break
                names = lower
            for k in np.flatnonzero((counts > 0) | (names != np.arange(len(members)))):
                out["row"].append(members[k]["row"])
                out["links"].append(int(counts[k]))
                out["a"].append(int(ids[k]))
                out["b"].append(int(ids[names[k]]))
        return out
    return compare


def near_pairs(unit: np.ndarray, threshold: float, seed: int, sigmas: float = 5.0) -> np.ndarray:
    """Matrix of the pairs with a cosine of at least the threshold.

    <code, y> / <code, x> estimates <x, y> without bias; its deviation shrinks with the dimension.
    """
    signs, factor = encode(unit, seed)
    dim = unit.shape[1]
    turned = unit @ rotation(dim, seed).T
    estimate = (signs / math.sqrt(dim)) @ turned.T / factor[:, None]
    spread = sigmas * np.sqrt(np.maximum(1 - factor ** 2, 0) / factor ** 2 / max(dim - 1, 1))
    i, j = np.nonzero(np.triu(estimate + spread[:, None] >= threshold, 1))
    linked = np.zeros((len(unit), len(unit)), dtype=bool)
    for at in range(0, len(i), 100_000):
        a, b = i[at:at + 100_000], j[at:at + 100_000]
        linked[a, b] = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
    return linked | linked.T
