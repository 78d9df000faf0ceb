"""Encoding texts as byte-level BPE tokens and decoding tokens back to bytes.

Texts repeat their words, so a batch is first cut wherever a token surely begins, and
the tokenizer sees each distinct piece once.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A batch is encoded in slices of about this many bytes, and distinct pieces in groups of this many.
SLICE, GROUP = 1 << 23, 20_000
#: A worker remembers the tokens of about this many pieces for its next batches, none longer than ``SHORT`` characters.
REMEMBERED, SHORT = 200_000, 40
#: The library that encodes by ranks refuses runs of very many blanks.
LONG = 10_000
_BLANK, _LETTER, _DIGIT, _SIGN = 1, 2, 3, 4


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary in ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str, special_tokens: bool = False):
    """The tokenizer of ``path``. Strings of special tokens in a text are ordinary text unless ``special_tokens``."""
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special_tokens
    return tokenizer


@functools.lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.LargeBinaryArray:
    """The bytes of every id. The vocabulary writes each byte as a visible character; the last entry is empty."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokenizer = load_tokenizer(path)
    special = {i for i, token in tokenizer.get_added_tokens_decoder().items() if token.special}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values()) + 1)]
    return pa.array(
        [t.encode() if i in special else bytes(byte_of[c] for c in t) for i, t in enumerate(tokens)] + [b""], pa.large_binary())


@functools.cache
def _kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of every ASCII byte, and between which kinds a token ends."""
    kind, ends = np.zeros(256, np.uint8), np.zeros((5, 5), bool)
    kind[0x21:0x7F] = _SIGN
    kind[ord("0") : ord("9") + 1] = _DIGIT
    kind[ord("A") : ord("Z") + 1] = kind[ord("a") : ord("z") + 1] = _LETTER
    kind[[*range(9, 14), 32]] = _BLANK
    # A sign may take letters with it, as in 's.
    ends[_LETTER, [_BLANK, _DIGIT, _SIGN]] = ends[_DIGIT, [_BLANK, _LETTER, _SIGN]] = ends[_SIGN, _BLANK] = True
    return kind, ends


def _special_tokens(held: np.ndarray, texts: np.ndarray, tokenizer) -> Iterator[tuple[int, int]]:
    """Where special tokens begin and end, if the tokenizer looks for them."""
    if tokenizer.encode_special_tokens:
        return
    data = held.tobytes()
    for token in (str(t).encode() for t in tokenizer.get_added_tokens_decoder().values() if t.special):
        at = data.find(token)
        while at >= 0:
            end = at + len(token)
            # One text's end and the next one's beginning are no token.
            if np.searchsorted(texts, at, "right") == np.searchsorted(texts, end, "left"):
                yield at, end
                at = data.find(token, end)
            else:
                at = data.find(token, at + 1)


def _cuts(held: np.ndarray, texts: np.ndarray, tokenizer) -> np.ndarray:
    """Places between two bytes where a token surely ends, and where texts begin and end."""
    kind, ends = _kinds()
    kinds, cut = kind[held], np.zeros(len(held) + 1, bool)
    cut[1:-1] = ends[kinds[:-1], kinds[1:]]
    # Characters from U+00C0 to U+07FF have two bytes and are not blank.
    cut[2:-1] |= (held[1:-1] >= 0x80) & (held[:-2] >= 0xC3) & (held[:-2] < 0xE0) & (kinds[2:] == _BLANK)
    for start, end in _special_tokens(held, texts, tokenizer):
        cut[start + 1 : end] = False
        cut[[start, end]] = True
    cut[texts] = True
    return np.flatnonzero(cut)


def _flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """The lists' lengths and all their numbers."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return sizes, np.fromiter(chain.from_iterable(lists), np.int32, sizes.sum())


def _lists(sizes: np.ndarray, numbers: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), numbers)


#: Ids of pieces seen by this worker, beside each tokenizer in use.
_known: dict[int, tuple[object, dict[str, bytes]]] = {}


@functools.cache
def _ranks(path: str):
    """The same vocabulary for a library that is faster on single pieces, but knows no special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_by_ranks(ranks_path: str, tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Encode pieces with the vocabulary's ranks; special tokens and long pieces go to ``tokenizer``."""
    fast = _ranks(ranks_path).encode_ordinary
    special = set() if tokenizer.encode_special_tokens else {str(t) for t in tokenizer.get_added_tokens_decoder().values()}

    def encoded(piece: str) -> list[int]:
        if len(piece) > LONG or piece in special:
            return tokenizer.encode(piece, add_special_tokens=False).ids
        return fast(piece)

    return lambda pieces: [encoded(p) for p in pieces]


def _ids(pieces: list[str], tokenizer, encode: Callable[[list[str]], list[list[int]]] | None) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each piece, and all ids."""
    _, known = _known.setdefault(id(tokenizer), (tokenizer, {}))
    if len(known) > REMEMBERED:
        known.clear()
    new = [p for p in pieces if p not in known]
    for start in range(0, len(new), GROUP):
        group = new[start : start + GROUP]
        ids = encode(group) if encode else [e.ids for e in tokenizer.encode_batch_fast(group, add_special_tokens=False)]
        known.update(zip(group, (array("i", i).tobytes() for i in ids), strict=True))
    held = [known[p] for p in pieces]
    for piece in new:
        if len(piece) > SHORT:
            del known[piece]
    return np.fromiter(map(len, held), np.int64, len(held)) // 4, np.frombuffer(b"".join(held), np.int32)


def encode_batch(texts: pa.Array, tokenizer, places: bool = False, encode=None) -> pa.ListArray:
    """Each text's ids or, with ``places``, the first character of each of its tokens.

    ``encode`` may replace the tokenizer for distinct pieces; it must give the same ids.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8)[: begins[-1]] if data else np.empty(0, np.uint8)
    cuts = begins[0] + _cuts(held[begins[0] :], begins - begins[0], tokenizer)
    if len(cuts) < 2:
        return _lists(np.zeros(len(texts)), np.empty(0, np.int32))
    pieces = pa.BinaryArray.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), data]).dictionary_encode()
    distinct = pieces.dictionary.cast(pa.string()).to_pylist()
    if places:
        sizes, numbers = _flat([[first for first, _ in e.offsets] for e in tokenizer.encode_batch(distinct, add_special_tokens=False)])
    else:
        sizes, numbers = _ids(distinct, tokenizer, encode)
    used = pieces.indices.to_numpy()
    numbers = _lists(sizes, numbers).take(pieces.indices).flatten()
    before = np.concatenate([[0], np.cumsum(sizes[used])])
    sizes_of_texts = np.diff(before[np.searchsorted(cuts, begins)])
    if places:
        characters = np.concatenate([[0], np.cumsum((held & 0xC0) != 0x80)])
        in_text = np.repeat(characters[cuts[:-1]], sizes[used]) - np.repeat(characters[begins[:-1]], sizes_of_texts)
        numbers = (numbers.to_numpy() + in_text).astype(np.int32)
    return _lists(sizes_of_texts, numbers)


def slices(texts: pa.Array) -> list[slice]:
    """Where to cut a batch of any size for ``encode_batch``."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(sizes // SLICE)) + 1).tolist()
    return [slice(start, stop) for start, stop in zip([0, *cuts], [*cuts, len(texts)], strict=True)]


def encode_slices(texts: pa.Array, tokenizer, places: bool = False) -> pa.ListArray:
    """``encode_batch`` for a batch of any size."""
    return pa.concat_arrays([encode_batch(texts[part], tokenizer, places) for part in slices(texts)])


def _encoder(path: str, places: bool):
    def encoded(texts: pa.Array) -> pa.Array:
        return encode_slices(texts, load_tokenizer(path), places)

    return F.arrow_udf(encoded, "array<int>")


def encode_text(text: Column, path: str) -> Column:
    """The ids of a text's tokens, as ``array<int>``. Null and empty texts have none."""
    return _encoder(path, places=False)(text)


def token_places(text: Column, path: str) -> Column:
    """Where in its text each token of ``encode_text`` lies: ``array<int>`` of first characters.

    Tokens that share a character, because its bytes are split between them, name the same one.
    """
    return _encoder(path, places=True)(text)


def decode_tokens(ids: Column, path: str) -> Column:
    """The bytes that a list of ids stands for.

    Any part of a text's ids can be decoded; it may begin or end inside a character.
    ``readable`` turns such bytes into text. A null list gives null; ids that are null
    or not in the vocabulary add nothing.
    """

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        table = _token_bytes(path)
        flat = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        tokens = table.take(pa.array(np.where((flat >= 0) & (flat < len(table)), flat, len(table) - 1)))
        ends = np.frombuffer(tokens.buffers()[1], np.int64)[: len(tokens) + 1]
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        offsets = ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), tokens.buffers()[2]])
        return pc.if_else(lists.is_valid(), texts, None).cast(pa.binary())

    return decoded(ids)


def readable(decoded: Column) -> Column:
    """Decoded bytes as text, with U+FFFD for what is left of characters cut at either end."""
    return F.make_valid_utf8(decoded.cast("string"))
