"""Rearranging texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix, and the middle is moved behind the
other two. All texts of a batch are rearranged at once: the scanned cuts become
differences in an array over the batch's bytes, whose cumulative sum says how far
each byte moves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before prefix, suffix and middle. All have the same length.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = len(PREFIX)
#: A batch is rearranged in slices of about this many bytes.
SLICE = 1 << 22


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes, and where each text begins; the last entry is where they end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.empty(0, np.uint8)
    return held, ends - ends[0]


def _texts(held: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(held)).cast(pa.string())


def _moved_to(size: int, starts: list[np.ndarray], targets: list[np.ndarray]) -> np.ndarray:
    """Where each of ``size`` bytes goes when the run from ``starts`` goes to ``targets``.

    Runs are given in the order in which they lie, text by text; empty runs are allowed.
    """
    starts, targets = np.stack(starts, 1).ravel(), np.stack(targets, 1).ravel()
    shifts, moves = targets - starts, np.zeros(size + 1, np.int64)
    np.add.at(moves, starts, np.diff(shifts, prepend=0))
    return np.arange(size) + np.cumsum(moves[:-1])


def _character_starts(held: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero((held & 0xC0) != 0x80), len(held))


def _layout(begin: np.ndarray, sizes: tuple[np.ndarray, ...], marked: np.ndarray, suffix_first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where prefix, middle and suffix begin in outputs that begin at ``begin``."""
    prefix, middle, suffix = sizes
    mark = np.where(marked, MARK, 0)
    to_prefix = begin + mark + np.where(suffix_first, mark + suffix, 0)
    to_suffix = begin + mark + np.where(suffix_first, 0, mark + prefix)
    to_middle = begin + np.where(marked, 3 * MARK + prefix + suffix, prefix)
    return to_prefix, to_middle, np.where(marked, to_suffix, begin + prefix + middle)


def _rearranged(texts: pa.Array, prefix_chars: pa.Array, middle_chars: pa.Array, form: pa.Array) -> pa.Array:
    held, ends = _bytes(texts)
    begin, end = ends[:-1], ends[1:]
    form = np.array(form.to_pylist(), object)
    marked, suffix_first = form != "plain", form == "spm"
    characters = _character_starts(held)
    first = np.searchsorted(characters, begin)
    cut = [characters[np.minimum(first + n, len(characters) - 1)] for n in np.cumsum(
        [prefix_chars.fill_null(0).to_numpy(zero_copy_only=False), middle_chars.fill_null(0).to_numpy(zero_copy_only=False)], axis=0)]
    sizes = cut[0] - begin, cut[1] - cut[0], end - cut[1]
    outputs = np.concatenate([[0], np.cumsum(end - begin + np.where(marked, 3 * MARK, 0))])
    targets = _layout(outputs[:-1], sizes, marked, suffix_first)
    out = np.empty(outputs[-1], np.uint8)
    out[_moved_to(len(held), [begin, *cut], list(targets))] = held
    for mark, target in zip((PREFIX, MIDDLE, SUFFIX), targets, strict=True):
        for i, byte in enumerate(mark.encode()):
            out[target[marked] - MARK + i] = byte
    return _texts(out, outputs)


def _restored(outputs: pa.Array, form: pa.Array) -> pa.Array:
    held, ends = _bytes(outputs)
    begin, end = ends[:-1], ends[1:]
    form = np.array(form.to_pylist(), object)
    marked, suffix_first = form != "plain", form == "spm"
    text_of = np.repeat(np.arange(len(begin)), end - begin)
    at = []
    for mark in (PREFIX, MIDDLE, SUFFIX):
        windows = [held[i : len(held) - MARK + 1 + i] == byte for i, byte in enumerate(mark.encode())]
        found = np.flatnonzero(np.logical_and.reduce(windows)) if len(held) >= MARK else np.empty(0, np.intp)
        found = found[marked[text_of[found]] & (text_of[found] == text_of[found + MARK - 1])]
        place = begin.copy()
        place[text_of[found]] = found
        at.append(place)
    prefix, middle, suffix = at
    sizes = (
        np.where(marked, np.where(suffix_first, middle, suffix) - prefix - MARK, end - begin),
        np.where(marked, end - middle - MARK, 0),
        np.where(marked, np.where(suffix_first, prefix, middle) - suffix - MARK, 0))
    texts = np.concatenate([[0], np.cumsum(end - begin - np.where(marked, 3 * MARK, 0))])
    runs = [texts[:-1], texts[:-1] + sizes[0], texts[:-1] + sizes[0] + sizes[1]]
    sources = _layout(begin, sizes, marked, suffix_first)
    return _texts(held[_moved_to(texts[-1], runs, list(sources))], texts)


def _in_slices(change: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array) -> pa.Array:
    """Apply ``change`` to rows of about ``SLICE`` bytes at a time."""

    def slices() -> Iterator[pa.Array]:
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(sizes // SLICE)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(texts)], strict=True):
            yield change(*(column[start:stop] for column in (texts, *others)))

    return pa.concat_arrays(slices()) if len(texts) else pa.array([], pa.string())


def _rearrange(texts: pa.Array, prefix_chars: pa.Array, middle_chars: pa.Array, form: pa.Array) -> pa.Array:
    return _in_slices(_rearranged, texts, prefix_chars, middle_chars, form)


def _restore(outputs: pa.Array, form: pa.Array) -> pa.Array:
    return _in_slices(_restored, outputs, form)


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output`` in this ``form``."""
    return F.arrow_udf(_restore, "string")(output, form)


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Move the middle of most texts behind their ends.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    document: ``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` (null if plain) and ``output``. The forms are

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of the rest;
    * ``plain``: the text itself, for all but ``rearranged_percent``, for empty and null
      texts and for those that hold one of the marks, which could not be read back.

    Cuts and forms follow from a hash of ``seed`` and ``doc_id`` alone, so reruns agree,
    and repeated ids with equal texts are cut alike. A null ``doc_id`` counts as an
    empty one.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    hashes = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    drawn = docs.select(
        "doc_id", text.alias("text"), F.length(text).cast("long").alias("n"), F.array(*hashes).alias("h"))
    cut, other = (F.col("h")[i] % (F.col("n") + 1) for i in (0, 1))
    held = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | held | (F.col("h")[2] % 100 >= rearranged_percent)
    formed = drawn.select(
        "doc_id", "text", "n",
        F.when(plain, "plain").when(F.col("h")[3] % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        F.least(cut, other).alias("first"), F.abs(cut - other).alias("between"))
    chosen = F.col("form") != "plain"
    return formed.select(
        "doc_id", "text", "n", "form", F.when(chosen, F.col("first")).alias("prefix_chars"),
        F.when(chosen, F.col("between")).alias("middle_chars"),
    ).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.arrow_udf(_rearrange, "string")("text", "prefix_chars", "middle_chars", "form").alias("output"))


FILL_IN_MIDDLE_SQL = """
with hashed as (
    select doc_id, coalesce(text, '') as text, length(coalesce(text, '')) as n, sha256('1:' || doc_id) as digest
    from documents
), drawn as (
    select *, ('0x' || digest[1:8])::bigint % (n + 1) as a, ('0x' || digest[9:16])::bigint % (n + 1) as b,
        ('0x' || digest[17:24])::bigint % 100 as c, ('0x' || digest[25:32])::bigint % 100 as d
    from hashed
), formed as (
    select doc_id, text, n, least(a, b) as first, greatest(a, b) as last,
        case when n = 0 or contains(text, '<P>') or contains(text, '<S>') or contains(text, '<M>') or c >= 90 then 'plain'
            when d < 20 then 'spm' else 'psm' end as form
    from drawn
)
select doc_id, n, form,
    case when form <> 'plain' then first end as prefix_chars,
    case when form <> 'plain' then last - first end as middle_chars,
    sha256(case form when 'plain' then text
        when 'psm' then '<P>' || text[1:first] || '<S>' || text[last + 1:] || '<M>' || text[first + 1:last]
        else '<S>' || text[last + 1:] || '<P>' || text[1:first] || '<M>' || text[first + 1:last] end) as output_sha256,
    sha256(text) as restored_sha256
from formed
"""
