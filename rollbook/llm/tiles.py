"""Comparing the members of groups of any size with each other, in tasks of bounded size.

A group is cut into blocks and every pair of blocks is a tile of its own. A tile
reports per member how many partners it found and which part of the graph it
belongs to, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_into_tiles(members: DataFrame, group: list[str], key: str, blocks: str) -> DataFrame:
    """Send each member to the tiles of its group.

    ``blocks`` holds the number of blocks of the member's group. Adds ``tile_row``
    and ``tile_column`` (the tile's two blocks, row <= column) and ``block`` (the
    member's own).
    """
    own = members.withColumn("block", F.pmod(F.xxhash64(key), F.col(blocks)).cast("int"))
    return (
        own.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
        .withColumn("tile_row", F.least("block", "_other"))
        .withColumn("tile_column", F.greatest("block", "_other"))
        .drop("_other", blocks)
    )


def tile_sides(block: np.ndarray, row: int, column: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a tile's two sides."""
    return np.flatnonzero(block == row), np.flatnonzero(block == column)


def smallest_connected(names: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each member, the smallest name it is connected to by the links ``a``-``b`` (positions)."""
    least = names.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if np.array_equal(before, least):
            return least
