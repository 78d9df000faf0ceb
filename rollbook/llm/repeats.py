"""Removing long passages that occur more than once anywhere in a corpus, byte for byte.

Sorting all suffixes of a corpus is out of reach, and hardly any of them matter:

1. Every ``length``-byte string is represented by its ``GRAM``-byte substring with
   the smallest hash. Equal strings have equal representatives, so only strings
   whose representative occurs again can repeat.
2. Neighbouring strings share a representative. Where a whole run of them occurs
   again, equal hashes of the run show it.
3. What is left are runs at the ends of repeated passages. Different runs with the
   same representative are aligned at it and a positional Burrows-Wheeler transform is
   taken over them: the runs of all shards start in one interleaved order, each
   column refines that order by one stable partition, and the common prefixes of
   neighbours, carried along, give the repeated intervals. No suffix is sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.byte_hashing import fixed_length_hashes, prefix_hashes, substring_hashes
from rollbook.llm.tiles import cut_into_tiles
from rollbook.session import discard, materialize

GRAM = 40
#: Runs with one representative that are compared in one task.
BLOCK = 4_096


def representative_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share a representative.

    Returns the representative's hash and position, the run's first start, its
    number of starts and a hash of all its bytes.
    """
    prefixes = prefix_hashes(data)
    grams = fixed_length_hashes(prefixes, GRAM)
    width = length - GRAM + 1
    # The position in the low half picks the leftmost of equal hashes.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    count = len(grams) - width + 1
    padded = np.concatenate([ranked, np.full(-len(ranked) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    forward = np.minimum.accumulate(padded, 1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(backward[:count], forward[width - 1 : width - 1 + count])
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    end = np.append(first[1:], count)
    at = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return grams[at], at, first, end - first, substring_hashes(prefixes, first, end - 1 + length)


def _runs(length: int):
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [representative_runs(np.frombuffer(text.encode(), np.uint8), length) for text in batch["text"]]
            if each:
                gram, at, first, count, whole = (np.concatenate(part) for part in zip(*each, strict=True))
                yield pd.DataFrame({
                    "key": np.repeat(batch["key"].to_numpy(), [len(runs[0]) for runs in each]),
                    "gram": gram.view(np.int64), "at": at.astype(np.int32), "first": first.astype(np.int32),
                    "count": count.astype(np.int32), "whole": whole.view(np.int64)})

    return runs


def repeated_columns(rows: np.ndarray, inside: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` bytes repeat between the aligned rows of a group.

    ``rows`` are bytes (a row per run), ``inside`` tells which belong to the run and
    ``group`` which rows to compare. Returns for each row and start column whether the
    string starting there stands at the same place in another row of the group.
    """
    count, columns = rows.shape
    found = np.zeros((count, columns - length + 1), bool)
    order = np.argsort(group, kind="stable")
    # since[i]: the first column from which rows order[i - 1] and order[i] agree up to here.
    since = np.where(np.diff(group[order], prepend=-1) == 0, 0, columns + 1)
    places = np.arange(count)
    for column in range(columns):
        symbol = group[order] * 256 + rows[order, column]
        refined = np.argsort(symbol, kind="stable")
        before = np.concatenate([[0], refined[:-1]])
        same = np.diff(symbol[refined], prepend=-1) == 0
        # Two rows agree since the latest start between them in the order so far.
        bounds = np.stack([np.where(same, before + 1, refined), np.minimum(refined + 1, count - 1)], 1).ravel()
        latest = np.maximum.reduceat(since, bounds)[::2]
        latest = np.where(refined == count - 1, np.maximum(latest, since[-1]), latest)
        order = order[refined]
        here = inside[order, column]
        since = np.where(same & here & inside[order[places - 1], column], latest, column + 1)
        if column >= length - 1:
            agree = np.flatnonzero(since <= column - length + 1)
            found[order[agree], column - length + 1] = True
            found[order[agree - 1], column - length + 1] = True
    return found


def _compared(length: int):
    left = length - GRAM

    def compared(tile: pd.DataFrame) -> pd.DataFrame:
        rows = np.zeros((len(tile), left + length), np.uint8)
        inside = np.zeros(rows.shape, bool)
        shift = (left - (tile["at"] - tile["first"])).to_numpy()
        for i, (start, run) in enumerate(zip(shift, tile["bytes"], strict=True)):
            rows[i, start : start + len(run)] = np.frombuffer(run, np.uint8)
            inside[i, start : start + len(run)] = True
        group = np.unique(tile["gram"], return_inverse=True)[1]
        row, column = np.nonzero(repeated_columns(rows, inside, group, length))
        start = tile["first"].to_numpy()[row] + column - shift[row]
        breaks = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-9) != 1))
        return pd.DataFrame({
            "key": tile["key"].to_numpy()[row[breaks]], "first": start[breaks],
            "count": np.diff(np.append(breaks, len(row)))})

    return compared


def _cut_out(length: int):
    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([
                {"key": key, "gram": r["gram"], "at": r["at"], "first": r["first"],
                 "bytes": data[r["first"] : r["first"] + r["count"] - 1 + length]}
                for key, text, runs in zip(batch["key"], batch["text"], batch["ends"], strict=True)
                for data in [text.encode()] for r in runs
            ], columns=["key", "gram", "at", "first", "bytes"])

    return cut_out


def _without(length: int, whole_characters: bool):
    def without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, runs in zip(batch["key"], batch["text"], batch["runs"], strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for r in runs:
                    edges[r["first"]] += 1
                    edges[r["first"] + r["count"] - 1 + length] -= 1
                removed = np.cumsum(edges)[:-1] > 0
                spans = int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum())
                kept = data[~removed].tobytes()
                out.append((key, int(removed.sum()), spans, kept.decode(errors="ignore") if whole_characters else kept))
            yield pd.DataFrame(out, columns=["key", "n_removed", "n_spans", "kept"])

    return without


def remove_repeats(docs: DataFrame, length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string that also starts elsewhere.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are judged as
    UTF-8 bytes and as they came in; strings never cross documents, and a string
    repeated inside one document counts. Returns a row per text from which something
    was cut: ``text_key`` (``xxhash64`` of the text), ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept`` (the remaining bytes, which may start or end inside
    a character; with ``whole_characters`` a string without what is left of those).
    Equal texts of ``length`` bytes or more are removed whole, repeated rows included.
    Null, empty and shorter texts are never cut.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key")).where(F.octet_length("text") >= length)
    every_run = materialize(
        keyed.mapInPandas(_runs(length), "key long, gram long, at int, first int, count int, whole long"), "runs")
    # Stored first: Spark splits a join's very frequent keys only where both sides come straight from a shuffle.
    again = materialize(
        every_run.groupBy("gram").agg(F.count("*").alias("_n")).where("_n > 1").select("gram"), "repeated-grams")
    runs = materialize(every_run.join(again, "gram"), "repeated-runs")
    discard(every_run)
    discard(again)
    wholes = materialize(
        runs.groupBy("gram", "whole", F.expr("at - first").alias("lead"))
        .agg(F.count("*").alias("uses"), F.min(F.struct("key", "first")).alias("one")), "run-contents")
    varied = wholes.groupBy("gram").agg((F.count("*") > 1).alias("varied"))
    judged = runs.withColumn("lead", F.expr("at - first")).join(wholes.join(varied, "gram"), ["gram", "whole", "lead"])
    # Where runs with one representative differ, one run of each content is compared further.
    run = F.struct("gram", "at", "first", "count", (F.col("uses") > 1).alias("repeated"),
                   (F.col("varied") & (F.struct("key", "first") == F.col("one"))).alias("compared"))
    by_text = judged.groupBy("key").agg(F.collect_set(run).alias("runs"))
    one_each = keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    one_row = by_text.join(one_each, "key").withColumnsRenamed({"key": "_key", "doc_id": "_doc_id"})
    texts = materialize(
        keyed.join(one_row, (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))).dropDuplicates(["key"])
        .select("key", "text", F.filter("runs", lambda r: r["repeated"]).alias("runs"),
                F.filter("runs", lambda r: r["compared"]).alias("ends")),
        "texts-with-repeats")
    discard(runs)
    discard(wholes)
    ends = materialize(
        texts.where(F.size("ends") > 0).mapInPandas(_cut_out(length), "key long, gram long, at int, first int, bytes binary"),
        "run-ends")
    sizes = ends.groupBy("gram").agg(F.count("*").alias("n"))
    # Most representatives have a few runs, so many share a task; one with very many is cut into tiles.
    bundles = max(1, ends.count() // (BLOCK // 2))
    small = F.col("n") <= BLOCK
    placed = ends.join(sizes, "gram").select(
        *ends.columns,
        F.when(small, F.pmod(F.xxhash64("gram"), F.lit(bundles))).otherwise(F.col("gram")).alias("part"),
        small.alias("bundled"), F.when(small, 1).otherwise(F.ceil(F.col("n") / BLOCK)).alias("blocks"),
        F.xxhash64("key", "first").alias("run"))
    tile = ["bundled", "part", "tile_row", "tile_column"]
    found = (
        cut_into_tiles(placed, tile[:2], "run", "blocks").groupBy(*tile)
        .applyInPandas(_compared(length), "key long, first int, count int")
        .groupBy("key").agg(F.collect_set(F.struct("first", "count")).alias("more")))
    starts = F.transform("runs", lambda r: F.struct(r["first"].alias("first"), r["count"].alias("count")))
    more = F.coalesce("more", F.array().cast("array<struct<first:int,count:int>>"))
    # Only texts whose runs were compared further have to meet the results of that.
    settled = texts.where(F.size("ends") == 0).select("key", "text", starts.alias("runs"))
    compared = texts.where(F.size("ends") > 0).join(found, "key", "left").select("key", "text", F.concat(starts, more).alias("runs"))
    return (
        settled.union(compared).where(F.size("runs") > 0)
        .mapInPandas(
            _without(length, whole_characters),
            f"key long, n_removed long, n_spans long, kept {'string' if whole_characters else 'binary'}")
        .withColumnRenamed("key", "text_key"))
