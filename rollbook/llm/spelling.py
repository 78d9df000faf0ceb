"""Grouping words that differ by one inserted, deleted or replaced character.

Every word is written with an end mark and turned around: ``stone`` gives
``stone$``, ``tone$s``, ``one$st`` and so on. Where a turned word ends is where it may be
edited, so all words that equal ``uv`` but for one character between ``u`` and ``v``
begin with ``v$u`` and have at most one character more. Sorting the turned words
without that character brings them together: a group holds one word for each
character of the alphabet and ``uv`` itself, however large the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import discard, materialize

#: Letters of which words consist.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Turned words of more letters are replaced by their digests, so that a word costs as many bytes as it has letters.
WRITTEN = 64
_MODULI, _BASE = (2**31 - 1, 2**31 - 19), 1_000_003


def words_in(text: Column) -> Column:
    """The runs of letters in a text as an array, with A to Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"({LETTERS})"), F.lit(1))


def count_words(occurrences: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and its ``n`` occurrences, for words that are long and frequent enough."""
    return (
        occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count))


def _powers(count: int, modulus: int) -> np.ndarray:
    powers = np.ones(max(count, 1), np.int64)
    known = 1
    while known < count:
        more = min(known, count - known)
        powers[known : known + more] = powers[:more] * pow(_BASE, known, modulus) % modulus
        known += more
    return powers


def _digests(word: str) -> np.ndarray:
    """Digests of all turned forms of ``word``: whole ones, then those without the character at which they end."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
    count = len(letters)
    columns = []
    for modulus in _MODULI:
        powers = _powers(count, modulus)
        before = np.concatenate([[0], np.cumsum(letters * powers % modulus) % modulus])
        after = np.concatenate([[0], np.cumsum(letters[::-1] * powers % modulus) % modulus])[::-1]
        columns += [np.concatenate([before, before[:-1]]), np.concatenate([after, after[1:]])]
    places = np.concatenate([np.arange(count + 1), np.arange(count)])
    lefts = np.concatenate([count - np.arange(count + 1), count - 1 - np.arange(count)])
    # 255 never occurs in written words.
    return np.hstack([np.full((len(places), 1), 255, np.uint8), np.stack([*columns, places, lefts], 1).astype("<i8").view(np.uint8)])


def _turned_digests(word: Column, written: int) -> Column:
    """``_turned`` for very long words, without the forms of at most ``written`` letters."""

    @F.arrow_udf("array<struct<turned: binary, whole: boolean, last: boolean>>")
    def turned(words: pa.Array) -> pa.Array:
        kind = pa.struct([("turned", pa.binary()), ("whole", pa.bool_()), ("last", pa.bool_())])
        offsets, parts = [0], [pa.array([], kind)]
        for word in words.to_pylist():
            digests, count = _digests(word), len(word)
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
            whole = np.arange(len(digests)) <= count
            last = np.concatenate([np.ones(count + 1, bool), np.append(letters[:-1] != letters[1:], True)])
            kept = np.where(whole, count, count - 1) > written
            digests = pa.array(list(map(bytes, digests[kept])), pa.binary())
            parts.append(pa.StructArray.from_arrays([digests, pa.array(whole[kept]), pa.array(last[kept])], fields=list(kind)))
            offsets.append(offsets[-1] + len(digests))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(parts))

    return turned(word)


def _turned(words: DataFrame) -> DataFrame:
    """All turned forms of the words (``rank``, ``word``).

    ``turned`` is the form itself (``whole``) or the form without the character at
    which it ends. ``last`` is false where the same character follows, since
    deleting either of them gives the same word.
    """
    length, at = F.length("word"), F.col("at")
    before, after = F.substring("word", F.lit(1), at), F.substring("word", at + 2, length)
    written = words.where(length <= WRITTEN + 1).select("rank", "word", F.explode(F.sequence(F.lit(0), length)).alias("at")).select(
        "rank", F.explode(F.array(
            F.when(length <= WRITTEN, F.struct(
                F.concat(F.substring("word", at + 1, length), F.lit("$"), before).cast("binary").alias("turned"),
                F.lit(True).alias("whole"), F.lit(True).alias("last"))),
            F.when(at < length, F.struct(
                F.concat(after, F.lit("$"), before).cast("binary").alias("turned"), F.lit(False).alias("whole"),
                (F.substring("word", at + 1, F.lit(1)) != F.substring("word", at + 2, F.lit(1))).alias("last"))),
        )).alias("form")).where("form is not null")
    longer = words.where(length > WRITTEN).select("rank", F.explode(_turned_digests(F.col("word"), WRITTEN)).alias("form"))
    return written.union(longer).select("rank", "form.*")


def near_words(words: DataFrame) -> DataFrame:
    """For words (``rank``, ``word``) with near words: ``rank``, ``n_near`` (how many), ``best`` (their lowest rank).

    Groups are read in order. Each of their words notes how many others it has and the
    lowest rank among them; pairs are never listed.
    """
    group = Window.partitionBy("turned")
    ordered = group.orderBy("rank")
    edited, deleted = F.count_if(~F.col("whole")).over(group), F.count_if(~F.col("whole") & F.col("last")).over(group)
    whole, least = F.count_if("whole").over(group), F.min("rank").over(group)
    noted = _turned(words).select(
        "rank",
        F.when(F.col("whole"), deleted).otherwise(edited - 1 + F.when(F.col("last"), whole).otherwise(0)).alias("others"),
        F.when(F.col("rank") == least, F.lead("rank").over(ordered)).otherwise(least).alias("other"))
    return noted.where("other is not null").groupBy("rank").agg(
        F.sum("others").alias("n_near"), F.min("other").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form_rank`` from every ``rank`` to the last one: ``rank``, ``root_rank``. Each round doubles the steps."""
    roots = materialize(forms.select("rank", F.col("form_rank").alias("root_rank"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("rank").alias("root_rank"), F.col("root_rank").alias("further"))
        moved = materialize(roots.join(further, "root_rank", "left").select(
            "rank", F.coalesce("further", "root_rank").alias("root_rank"), F.col("further").isNotNull().alias("moved")), "roots")
        discard(roots)
        roots = moved
    return roots.drop("moved")


def group_spellings(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5, outweighs: int = 5) -> DataFrame:
    """Find the usual spelling of every word.

    Takes a row per occurrence of a ``word``; other columns are ignored. Words with
    fewer than ``least_letters`` code points or ``least_count`` occurrences, and nulls,
    are left out. Returns a row per word: ``word``, ``n``, ``n_near`` (words that
    differ by exactly one inserted, deleted or replaced code point), ``form`` and
    ``form_n`` (the near word with the most occurrences, in case of ties the first in
    code point order, if it has at least ``outweighs`` times those of the word; else null) and
    ``root`` (where following the forms ends; the word itself if it has none).
    An empty table gives no rows.
    """
    counted = count_words(occurrences, least_letters, least_count).orderBy(F.desc("n"), "word")
    # Lower ranks are more frequent words; partitions are ranges of the order.
    words = materialize(counted.select("word", "n", F.monotonically_increasing_id().alias("rank")), "words")
    best = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = words.join(near_words(words.select("rank", "word")), "rank", "left").join(best, "best", "left")
    outweighed = F.col("form_n") >= outweighs * F.col("n")
    formed = materialize(near.select(
        "rank", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(outweighed, F.col("best")).alias("form_rank"), F.when(outweighed, F.col("form")).alias("form"),
        F.when(outweighed, F.col("form_n")).alias("form_n")), "forms")
    roots = _roots(formed.where("form_rank is not null").select("rank", "form_rank"))
    named = roots.join(words.select(F.col("rank").alias("root_rank"), F.col("word").alias("root")), "root_rank").drop("root_rank")
    return formed.join(named, "rank", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
