"""Packing documents into training sequences next to documents about the same things."""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.byte_bpe import encode_batch, encode_by_ranks, load_tokenizer, slices, vocabulary_file
from rollbook.session import materialize

#: Ends every document.
END_ID = 0
#: Documents in one index.
INDEX_ROWS = 2_000
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: A term is common if more than one in so many documents of an index use it.
COMMON = 32
#: Documents from which the map of contents is drawn, the most of them in one region, and numbers in a sketch.
MAPPED, REGION, SKETCH = 20_000, 16, 128

def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _tokenized(path: str, window: int):
    """Pieces that fill a sequence alone, rests shorter than that with all terms of their document, and each term's uses."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, uses = load_tokenizer(path, special_tokens=True), np.zeros(1 << 16, np.int64)
        encode = encode_by_ranks(path.removesuffix(".json") + ".tiktoken", tokenizer)
        for batch in (given[part] for given in batches for part in slices(given["text"])):
            out = []
            encoded = encode_batch(batch["text"], tokenizer, encode=encode)
            ends, numbers = encoded.offsets.to_numpy(), encoded.values.to_numpy().astype(np.uint16)
            for doc_id, key, first, end in zip(batch["doc_id"].to_pylist(), batch["key"].to_pylist(), ends[:-1], ends[1:], strict=True):
                ids = np.append(numbers[first:end], np.uint16(END_ID))
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    out.append((doc_id, len(ids), start, window, _checksum(ids[start : start + window])) + (None,) * 6)
                terms, counts = np.unique(ids, return_counts=True)
                uses[terms] += 1
                if whole < len(ids):
                    rest = ids[whole:]
                    out.append((doc_id, len(ids), whole, len(rest), None, rest.tobytes(), key,
                                terms.tobytes(), counts.astype(np.uint32).tobytes(), None, None))
            yield _tokenized_rows(out)
        yield _tokenized_rows([(None,) * 9 + (int(i), int(uses[i])) for i in np.flatnonzero(uses)])

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows(batches)
        # The worker keeps what it holds now until its next task, which may need much memory for something else.
        pa.default_memory_pool().release_unused()

    return tokenized


_REST = "doc_id long, doc_tokens long, start long, length long, ids_crc32 long, ids binary, key long, terms binary, counts binary"
_TOKENIZED = f"{_REST}, term int, uses long"
_TOKENIZED_COLUMNS = pa.schema([
    (name, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, _TOKENIZED.split(", "))])
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _tokenized_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_TOKENIZED_COLUMNS)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _TOKENIZED_COLUMNS, strict=True)], schema=_TOKENIZED_COLUMNS)


class TermWeights:
    """BM25 weights of terms in documents. ``rarity`` holds each term's weight in the whole corpus."""

    def __init__(self, rarity: np.ndarray, mean_length: float):
        self.rarity, self.mean_length = rarity.astype(np.float32), mean_length

    def of(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        fullness = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / self.mean_length)
        return (self.rarity[terms] * counts * (SATURATION + 1) / (counts + fullness)).astype(np.float32)


@functools.lru_cache(maxsize=1)
def _signs() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2, (1 << 16, SKETCH), np.int8) * np.int8(2) - np.int8(1)


def _sketches(rests: pd.DataFrame, weights: TermWeights) -> np.ndarray:
    """Unit vectors that lie close where documents share heavy terms."""
    signs, out = _signs(), np.zeros((len(rests), SKETCH), np.float32)
    for i, (terms, counts, length) in enumerate(zip(rests["terms"], rests["counts"], rests["doc_tokens"], strict=True)):
        terms = np.frombuffer(terms, np.uint16)
        out[i] = weights.of(terms, np.frombuffer(counts, np.uint32), length) @ signs[terms].astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _sketched(weights: TermWeights):
    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"sketch": list(_sketches(batch, weights))})

    return sketched


class ContentMap:
    """A line on which documents about the same things lie close.

    Clusters of ``points`` are halved again and again; each half takes as much of its
    cluster's stretch of the line as it has points.
    """

    def __init__(self, points: np.ndarray, low: float = 0.0, high: float = 1.0, levels: int = 60):
        self.low, self.high, self.halves = low, high, None
        self.towards = np.zeros(points.shape[1], np.float32)
        if len(points) < 2:
            return
        centred = points - points.mean(0)
        self.towards = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        side = centred @ self.towards > 0
        for _ in range(8):
            if side.all() or not side.any():
                return
            ends = [points[s].mean(0) for s in (~side, side)]
            near, far = (e / max(np.linalg.norm(e), 1e-9) for e in ends)
            self.towards = far - near
            side = points @ self.towards > 0
        if levels and len(points) > REGION and side.any() and not side.all():
            middle = low + (high - low) * (1 - side.mean())
            self.halves = ContentMap(points[~side], low, middle, levels - 1), ContentMap(points[side], middle, high, levels - 1)

    def places(self, points: np.ndarray) -> np.ndarray:
        lean = points @ self.towards
        if self.halves is None:
            return self.low + (self.high - self.low) * (2 + np.clip(lean, -2, 2)) / 4.001
        out, side = np.empty(len(points)), lean > 0
        for half, here in zip(self.halves, (~side, side), strict=True):
            if here.any():
                out[here] = half.places(points[here])
        return out


def _placed(weights: TermWeights, contents: ContentMap):
    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(place=contents.places(_sketches(batch, weights)))

    return placed


class Bm25Index:
    """For every term, the documents that use it and its weight there. ``keys`` are equal for equal texts.

    Lists of rare terms hold only their documents; those of terms that many documents
    use have a place for each document, so that they can be added up as they lie.
    """

    def __init__(self, terms: list[np.ndarray], counts: list[np.ndarray], keys: np.ndarray, weights: TermWeights):
        self.terms, self.texts = terms, np.unique(keys, return_inverse=True)[1]
        sizes = [len(t) for t in terms]
        document, term = np.repeat(np.arange(len(terms)), sizes), np.concatenate(terms).astype(np.intp)
        weight = weights.of(term, np.concatenate(counts), np.repeat([c.sum() for c in counts], sizes))
        uses = np.bincount(term, minlength=len(weights.rarity))
        common = np.flatnonzero(uses * COMMON > len(terms))
        self.row = np.full(len(uses), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), len(terms)), np.float32)
        often = self.row[term] >= 0
        self.common[self.row[term[often]], document[often]] = weight[often]
        order = np.flatnonzero(~often)[np.argsort(term[~often], kind="stable")]
        self.document, self.weight = document[order], weight[order]
        self.length = np.where(self.row < 0, uses, 0)
        self.first = np.cumsum(self.length) - self.length

    def scores(self, document: int) -> np.ndarray:
        """The BM25 score of every document for all terms of ``document``."""
        terms = self.terms[document]
        rows, lengths = self.row[terms], self.length[terms]
        listed = np.repeat(self.first[terms] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        rare = np.bincount(self.document[listed], self.weight[listed], len(self.terms))
        return rare + self.common[rows[rows >= 0]].sum(0)

    def neighbours(self, document: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share terms with ``document``, best first; one of each text and none of its own."""
        score = self.scores(document)
        free = np.flatnonzero((score > 0) & ~used & (self.texts != self.texts[document]))
        # Positive floats order like their bits; the lower half settles ties and says which document it is.
        bits = score[free].astype(np.float32).view(np.int32).astype(np.int64)
        ranked = np.sort((np.iinfo(np.int32).max - bits) << 32 | free) & 0xFFFFFFFF
        texts, places = self.texts[ranked], np.arange(len(ranked))
        best = np.zeros(len(self.texts), np.intp)
        best[texts[::-1]] = places[::-1]
        return ranked[best[texts] == places]


def pack_by_similarity(documents: list[np.ndarray], index: Bm25Index, window: int) -> list[tuple[int, int, int, int, int]]:
    """Fill windows: (document, start, length, window number, offset) of every piece.

    A window's first document is its seed; its unused neighbours follow, best first,
    then any unused document. The one that no longer fits is cut, and what is left of
    it seeds the next window.
    """
    used, pieces = np.zeros(len(documents), bool), []
    number, filled, queue, unseen = 0, 0, [], 0
    while True:
        while queue and used[queue[-1]]:
            queue.pop()
        if queue:
            current = queue.pop()
        else:
            while unseen < len(documents) and used[unseen]:
                unseen += 1
            if unseen == len(documents):
                return pieces
            current = unseen
        used[current] = True
        start, left = 0, len(documents[current])
        while left:
            if not filled:
                queue = index.neighbours(current, used)[::-1].tolist()
            length = min(left, window - filled)
            pieces.append((current, start, length, number, filled))
            start, left, filled = start + length, left - length, filled + length
            if filled == window:
                number, filled = number + 1, 0


def _indexes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the sorted rows of a partition into indexes of ``INDEX_ROWS`` documents, the last of up to twice as many."""
    waiting = pd.DataFrame()
    for batch in batches:
        waiting = pd.concat([waiting, batch], ignore_index=True) if len(waiting) else batch
        while len(waiting) >= 2 * INDEX_ROWS:
            yield waiting[:INDEX_ROWS]
            waiting = waiting[INDEX_ROWS:].reset_index(drop=True)
    if len(waiting):
        yield waiting


def _packed(weights: TermWeights, window: int):
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = 0
        for rows in _indexes(batches):
            shard = rows.sort_values(["doc_id", "start", "key"], kind="stable").reset_index(drop=True)
            documents = [np.frombuffer(ids, np.uint16) for ids in shard["ids"]]
            index = Bm25Index(
                [np.frombuffer(t, np.uint16) for t in shard["terms"]], [np.frombuffer(c, np.uint32) for c in shard["counts"]],
                shard["key"].to_numpy(), weights)
            pieces = pack_by_similarity(documents, index, window)
            rows = np.array([p[0] for p in pieces])
            first = np.array([p[1] for p in pieces])
            yield pd.DataFrame({
                "doc_id": shard["doc_id"].to_numpy()[rows],
                "start": shard["start"].to_numpy()[rows] + first,
                "length": [p[2] for p in pieces],
                "ids_crc32": [_checksum(documents[d][s : s + n]) for d, s, n, _, _ in pieces],
                "doc_tokens": shard["doc_tokens"].to_numpy()[rows],
                "sequence_id": (int(shard["shard"].iloc[0]) << 40) + sequences + np.array([p[3] for p in pieces], np.int64),
                "offset": [p[4] for p in pieces],
            })
            sequences += pieces[-1][3] + 1

    return packed


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, window: int = 1_024) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32`` (over its ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every id lies in one piece.

    Texts are encoded with the byte-level vocabulary ``byte_bpe_50k.json`` of
    ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``), which reads its
    special tokens as such, and end with ``END_ID``. Long documents first fill sequences alone. What is left of each lies
    on a ``ContentMap`` of the corpus, which is cut into BM25 indexes of about
    ``INDEX_ROWS`` documents. A seed's neighbours in its index, by all terms of the
    whole documents, fill its window; documents in other indexes are not searched.
    Equal texts share a window only where an index has nothing else left. Only the
    last sequence of an index can be short. Null and empty texts are one ``END_ID``;
    repeated rows are packed one by one; an empty table gives no rows.
    """
    path = vocabulary_file(tokenizer_dir)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    tokens = materialize(keyed.mapInArrow(_tokenized(path, window), _TOKENIZED), "tokens")
    count, mean_length = tokens.where("start = 0").agg(F.count("*"), F.coalesce(F.avg("doc_tokens"), F.lit(1.0))).first()
    # One row per entry of the vocabulary, however large the corpus.
    uses = np.zeros(1 << 16)
    for term, n in tokens.where("term is not null").groupBy("term").agg(F.sum("uses")).collect():
        uses[term] = n
    weights = TermWeights(np.log1p((count - uses + 0.5) / (uses + 0.5)), mean_length)
    rests = tokens.where("ids is not null").drop("term", "uses")
    indexes = -(-rests.count() // INDEX_ROWS) or 1
    partitions = min(indexes, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    mapped = (
        rests.select("terms", "counts", "doc_tokens").sample(min(1.0, MAPPED / max(count, 1)), seed=1)
        .mapInPandas(_sketched(weights), "sketch array<float>").toPandas()["sketch"])
    contents = ContentMap(np.array(mapped.tolist(), np.float32).reshape(-1, SKETCH))
    # Stored first: cutting the line into equal parts reads the places once more.
    placed = materialize(rests.mapInPandas(_placed(weights, contents), f"{_REST}, place double"), "places")
    packed = (
        placed.withColumn("tie", F.xxhash64("doc_id", "start", F.monotonically_increasing_id()))
        .repartitionByRange(partitions, "place", "tie").sortWithinPartitions("place", "tie").drop("tie")
        .withColumn("shard", F.spark_partition_id()).mapInPandas(_packed(weights, window), _PIECES))
    alone = tokens.where("ids_crc32 is not null").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return alone.union(packed)
