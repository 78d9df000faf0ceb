"""Near-duplicate vectors: random-hyperplane hashing, exact cosines, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.components import connected_components
from rollbook.llm.tiles import cut_into_tiles, smallest_connected, tile_sides
from rollbook.session import materialize

#: The chance that a pair exactly at the threshold meets in some table.
RECALL = 0.9999
#: Vectors that share a hash value on average, and vectors in a block.
PER_BUCKET, BLOCK = 400, 1_024


def tables_needed(threshold: float, bits: int, recall: float = RECALL) -> int:
    """Tables of ``bits`` hyperplanes that find a pair of cosine ``threshold`` with chance ``recall``."""
    same = (1 - acos(threshold) / pi) ** bits
    return max(1, ceil(log(1 - recall) / log(1 - same)))


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hashed(tables: int, bits: int, seed: int):
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = {}
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).normal(size=(size, tables * bits))
                matrix = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
                signs = (matrix @ planes[size] > 0).reshape(len(rows), tables, bits)
                codes = signs @ (1 << np.arange(bits, dtype=np.int64))
                yield pd.DataFrame({
                    "key": rows["key"], "copies": rows["copies"], "size": size,
                    "vector": [v.tobytes() for v in matrix], "codes": list(codes)})

    return hashed


def _linked(threshold: float):
    def linked(tile: pd.DataFrame) -> pd.DataFrame:
        table, row, column = (int(tile[c].iloc[0]) for c in ("table", "tile_row", "tile_column"))
        matrix = np.stack([np.frombuffer(v) for v in tile["vector"]])
        # Scaling first keeps the squares of very small and very large numbers in range.
        matrix = matrix / np.abs(matrix).max(1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        left, right = tile_sides(tile["block"].to_numpy(), row, column)
        a, b = np.nonzero(matrix[left] @ matrix[right].T >= threshold)
        a, b = left[a], right[b]
        if row == column:
            a, b = a[a < b], b[a < b]
        codes = np.stack(tile["codes"].to_numpy())
        # A pair counts in the first table where it meets.
        new = np.ones(len(a), bool)
        for earlier in range(table):
            new &= codes[a, earlier] != codes[b, earlier]
        a, b = a[new], b[new]
        copies, keys = tile["copies"].to_numpy(), tile["key"].to_numpy()
        links = np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        out = pd.DataFrame({"key": keys, "links": links.astype(np.int64), "least": smallest_connected(keys, a, b)})
        return out[out["links"] > 0]

    return linked


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, seed: int = 0) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and find what hangs together.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns a row per
    row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable by links, itself included) and ``kept``
    (``vec_id = component_id``).

    Equal vectors are hashed once. Each table hashes a vector to the signs of its
    products with random hyperplanes, vectors with equal signs are compared in
    double precision, and there are as many tables as ``RECALL`` needs. Vectors that
    are null, zero or hold nulls or non-finite numbers, and rows without ``vec_id``,
    link with nothing; so do vectors of different lengths. Repeated rows link with
    each other. An empty table gives no rows.
    """
    usable = _usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("key"))
    classes = materialize(
        rows.where("key is not null").groupBy("key")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding")),
        "vector-classes")
    bits = max(4, round(log2(max(classes.count(), 1) / PER_BUCKET)))
    hashed = materialize(
        classes.select("key", "copies", "embedding").mapInPandas(
            _hashed(tables_needed(threshold, bits), bits, seed),
            "key long, copies long, size int, vector binary, codes array<long>"),
        "vector-codes")
    places = hashed.select("*", F.posexplode("codes").alias("table", "code"))
    buckets = (
        places.groupBy("size", "table", "code").agg(F.count("*").alias("n")).where("n > 1")
        .select("size", "table", "code", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    tile = ["size", "table", "code", "tile_row", "tile_column"]
    found = materialize(
        cut_into_tiles(places.join(buckets, ["size", "table", "code"]), tile[:3], "key", "blocks")
        .groupBy(*tile).applyInPandas(_linked(threshold), "key long, links long, least long"),
        "vector-links")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select(F.col("key").alias("a"), F.col("least").alias("b")))
    joined = (
        classes.select("key", "copies", "first_id").join(links, "key", "left")
        .join(reached.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key")))
    first = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(first, "component").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return (
        rows.select("vec_id", "key").join(named, "key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
