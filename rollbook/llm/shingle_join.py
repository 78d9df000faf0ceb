"""Near-duplicate texts: an exact Jaccard join over word shingles, found with banded MinHash LSH."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.byte_hashing import shingle_hashes
from rollbook.llm.components import connected_components
from rollbook.llm.tiles import cut_into_tiles, smallest_connected, tile_sides
from rollbook.session import discard, materialize

#: Trees (bands), and hash values that a tree's paths can have.
TREES, MAX_DEPTH = 32, 8
#: The chance that a pair exactly at the threshold shares a path in some tree.
RECALL = 0.999
#: Texts compared in one task, and sketches.
BLOCK, SKETCHES = 256, 4_096
#: Texts whose sketches differ in this share of their values or less stand for each other.
AROUND = 0.15

_FACTORS = np.random.default_rng(11).integers(0, 2**32, TREES * MAX_DEPTH, dtype=np.uint32) | np.uint32(1)


def path_length(threshold: float, recall: float = RECALL, trees: int = TREES, deepest: int = MAX_DEPTH) -> int:
    """How much of a tree's path two texts must share: the whole, shortened until ``recall`` is reached."""
    length = deepest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def minhash_sketch(shingles: np.ndarray, values: int) -> bytes:
    """The lowest byte of each of the first ``values`` minimal hashes of a text."""
    hashed = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.array([(hashed * f).min() & np.uint32(255) for f in _FACTORS[:values]], np.uint8).tobytes()


def text_shingles(text: str, words: int) -> np.ndarray:
    """Hashes of a text's shingles; a text without words, unless it is empty, is one shingle."""
    shingles = shingle_hashes(text, words)
    if len(shingles) or not text:
        return shingles
    return np.frombuffer(hashlib.blake2b(text.encode(), digest_size=8).digest(), np.uint64)


def _signed(words: int, depth: int):
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketches = []
            for text in batch["text"]:
                shingles = text_shingles(text, words)
                sketches.append(minhash_sketch(shingles, TREES * depth) if len(shingles) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "sketch": sketches})

    return signed


def most_apart(threshold: float, values: int) -> float:
    """The share of ``values`` in which the sketches of texts ``threshold`` alike differ at most, by four deviations."""
    return 1 - threshold + 4 * math.sqrt(threshold * (1 - threshold) / values)


def _held_together(apart: float):
    """Link texts of a path so that those whose sketches differ in ``apart`` of their values or less hang together.

    The first text of each path stands for all within ``AROUND`` of it. Those need
    no comparison of their own: whatever is near to one of them is linked to the
    first, by the triangle inequality.
    """

    def held(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("path", ignore_index=True)
        keys, member = np.unique(tile["key"].to_numpy(), return_inverse=True)
        path = tile["path"].to_numpy()
        sketches = np.frombuffer(b"".join(tile["sketch"]), np.uint8).reshape(len(tile), -1)
        left, a, b = np.arange(len(tile)), [], []
        while len(left):
            begins = np.append(True, path[left[1:]] != path[left[:-1]])
            first = left[begins][np.cumsum(begins) - 1]
            differing = (sketches[left] != sketches[first]).mean(axis=1)
            near = differing <= apart + AROUND
            a.append(member[left[near]])
            b.append(member[first[near]])
            left = left[differing > AROUND]
        least = smallest_connected(keys, np.concatenate(a), np.concatenate(b))
        return pd.DataFrame({"a": keys, "b": least})[keys != least]

    return held


def _candidates(texts: DataFrame, depth: int, apart: float) -> DataFrame:
    """``node`` and ``component`` of texts that may be linked, directly or through others.

    Takes ``key`` and ``sketch``. Texts meet where they share all values of a tree.
    Only those whose whole sketches are near enough hang together, so texts that
    share some boilerplate and meet by chance do not chain the corpus together.
    """
    trees = F.sequence(F.lit(0), F.lit(TREES - 1))
    steps = texts.select("key", F.explode(F.transform(
        trees, lambda t: F.xxhash64(t, F.substring("sketch", t * depth + 1, F.lit(depth))))).alias("path"))
    # The same texts often meet in many trees; one of these is enough.
    meeting = (
        steps.groupBy("path").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("members")).where("n > 1")
        .groupBy("n", "members").agg(F.min("path").alias("path")))
    members = materialize(steps.join(meeting.select("path", "n"), "path"), "text-meetings")
    # Paths of few texts share a task, so that there are not as many tasks as paths.
    small = F.col("n") <= SKETCHES
    bundles = max(1, members.where(small).count() // SKETCHES)
    placed = members.join(texts.select("key", "sketch"), "key").select(
        "key", "sketch", "path", small.alias("bundled"),
        F.when(small, F.pmod("path", F.lit(bundles))).otherwise(F.col("path")).alias("part"),
        F.when(small, 1).otherwise(F.ceil(F.col("n") / SKETCHES)).alias("blocks"))
    held = (
        cut_into_tiles(placed, ["bundled", "part"], "key", "blocks")
        .groupBy("bundled", "part", "tile_row", "tile_column").applyInPandas(_held_together(apart), "a long, b long"))
    found = connected_components(held)
    discard(members)
    return found


def shared_counts(sets: list[np.ndarray], columns: int = 4_096) -> np.ndarray:
    """Sizes of all intersections of the sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    column = np.cumsum(shared) - 1
    owner, item = owner[shared[item]], column[item[shared[item]]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), columns):
        at = slice(*np.searchsorted(item, [first, first + columns]))
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[at], item[at] - first] = 1
        total += part @ part.T
    return total


def _linked(words: int, threshold: float):
    def linked(tile: pd.DataFrame) -> pd.DataFrame:
        row, column = int(tile["tile_row"].iloc[0]), int(tile["tile_column"].iloc[0])
        tile = tile.drop_duplicates("key")
        sets = [text_shingles(t, words) for t in tile["text"]]
        sizes = np.array([len(s) for s in sets])
        shared = shared_counts(sets)
        near = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-6
        left, right = tile_sides(tile["block"].to_numpy(), row, column)
        a, b = np.nonzero(near[np.ix_(left, right)])
        a, b = left[a], right[b]
        if row == column:
            a, b = a[a < b], b[a < b]
        copies, keys = tile["copies"].to_numpy(), tile["key"].to_numpy()
        links = np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        out = pd.DataFrame({"key": keys, "links": links.astype(np.int64), "least": smallest_connected(keys, a, b)})
        return out[out["links"] > 0]

    return linked


def join_similar_texts(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per row:
    ``doc_id``, ``text_key`` (equal for equal texts), ``class_id`` (the smallest
    ``doc_id`` reachable by links) and ``n_links`` (other documents linked directly,
    copies included).

    Equal texts count as one text with copies. Each text has a path in every tree of
    banded MinHash LSH. Texts that share the first ``path_length`` steps in some tree
    and whose sketches are near enough hang together, and all texts that do are
    compared exactly, in tiles. A text
    of fewer words is one shingle, and so is one of other characters only. Empty and
    null texts and rows without ``doc_id`` link with nothing. Repeated rows are copies of each
    other. An empty table gives no rows.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    depth = path_length(threshold)
    signed = materialize(
        keyed.where("text is not null and doc_id is not null")
        .mapInPandas(_signed(words, depth), "doc_id long, key long, sketch binary"), "text-sketches").where("sketch is not null")
    texts = materialize(
        signed.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch")),
        "texts")
    candidates = _candidates(texts, depth, most_apart(threshold, TREES * depth))
    sizes = materialize(candidates.groupBy("component").agg(F.count("*").alias("n")), "candidate-sizes")
    # Small groups share a task, so that there are not as many tasks as groups.
    bundles = max(1, (sizes.where(F.col("n") <= BLOCK).agg(F.sum("n")).first()[0] or 0) // (BLOCK // 2))
    small = F.col("n") <= BLOCK
    members = candidates.join(sizes, "component").select(
        F.col("node").alias("key"), small.alias("bundled"),
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component")).alias("part"),
        F.when(small, 1).otherwise(F.ceil(F.col("n") / BLOCK)).alias("blocks"))
    members = members.join(texts.select("key", "copies", "first_id"), "key")
    compared = members.join(keyed.withColumnRenamed("doc_id", "first_id"), ["key", "first_id"])
    tile = ["bundled", "part", "tile_row", "tile_column"]
    found = materialize(
        cut_into_tiles(compared, tile[:2], "key", "blocks").groupBy(*tile)
        .applyInPandas(_linked(words, threshold), "key long, links long, least long"),
        "text-links")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select(F.col("key").alias("a"), F.col("least").alias("b")))
    joined = (
        texts.select("key", "copies", "first_id").join(links, "key", "left")
        .join(reached.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("component", F.coalesce("component", "key")))
    first = joined.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = joined.join(first, "component").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "class_id")
    return (
        keyed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("key")).alias("key"), F.col("key").alias("text_key"))
        .join(named, "key", "left")
        .select("doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"),
                F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
