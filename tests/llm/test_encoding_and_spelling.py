"""Encoding, filling in the middle and grouping spellings against plain Python and SQL.

All texts and words here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm import byte_bpe, fill_in_middle, jobs, spelling

DOCS = "doc_id long, text string, n long, form string, rank int, ids string"
TEXTS = [
    None, "", " ", "plain words here", "é😀 b ü", "a" * 3_000, "x y " * 90_000, "퟿\x00 ", " " * 70_000 + "end",
    "It's <|endoftext|> here", "holds <P> itself", "<S", "M>", "<<P", "twice the same", "twice the same", "漢字仮名" * 200]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [(i, t, 7, "f", 7, "i") for i, t in enumerate(TEXTS)] + [(i, t, 7, "f", 7, "i") for i, t in enumerate(TEXTS[3:5] * 40, 100)]
    rows += rows[3:4]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/empty/documents.parquet")
    return str(folder)


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_tokens_equal_those_of_another_library_and_decode_to_the_text(spark, tables):
    import base64

    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    other = tiktoken.Encoding("other", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    expected = set()
    for doc_id, text in texts:
        ids = other.encode_ordinary(text or "")
        expected.add((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(text or "")))
    rows = jobs.encode_documents(spark, tables).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(texts)
    assert jobs.encode_documents(spark, f"{tables}/empty").count() == 0


@pytest.mark.parametrize("special_tokens", [False, True])
def test_cutting_texts_does_not_change_tokens(monkeypatch, special_tokens):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 100)
    tokenizer = byte_bpe.load_tokenizer(byte_bpe.vocabulary_file(), special_tokens)
    draw = random.Random(1)
    signs = ["a", "Bc", "7", "_", "'s", "'", " ", "  ", "\n", "\t", ".", "é", "字", "\xa0", "\u3000", "\x1c", "\x85", "ß", "😀", "<|endoftext|>", "<|endof", "text|>"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(5_000)] + [None]
    whole = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    table = pa.array([*texts, "before"])[:-1]
    assert byte_bpe.encode_batch(table, tokenizer).to_pylist() == [e.ids for e in whole]
    assert byte_bpe.encode_batch(table[7:], tokenizer, places=True).to_pylist() == [[a for a, _ in e.offsets] for e in whole[7:]]


def test_split_characters(spark):
    path = byte_bpe.vocabulary_file()
    row = spark.createDataFrame([("aé😀 b",)], "text string").select(
        byte_bpe.encode_text(F.col("text"), path).alias("ids"), byte_bpe.token_places(F.col("text"), path).alias("places"),
    ).select(
        "*", byte_bpe.decode_tokens(F.slice("ids", 1, 3), path).alias("part"),
        byte_bpe.decode_tokens(F.array(F.lit(64), F.lit(None), F.lit(-5), F.lit(999_999)).cast("array<int>"), path).alias("odd"),
        byte_bpe.decode_tokens(F.lit(None).cast("array<int>"), path).alias("none"),
    ).select("*", byte_bpe.readable(F.col("part")).alias("readable")).first()
    # The emoji's four bytes lie in two tokens.
    assert row.places == [0, 1, 2, 2, 3]
    assert bytes(row.part) == "aé😀".encode()[:-1] and row.readable == "aé�"
    assert bytes(row.odd) == b"a" and row.none is None


def test_middle_is_moved_and_restored(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet").toPandas()
    connection = duckdb.connect()
    connection.register("documents", documents)
    expected = connection.sql(fill_in_middle.FILL_IN_MIDDLE_SQL).fetchall()
    rows = [tuple(r) for r in jobs.fill_in_documents(spark, tables).collect()]
    assert Counter(rows) == Counter(expected)
    assert {r[2] for r in rows} == {"plain", "psm", "spm"}
    texts = dict(zip(documents["doc_id"], documents["text"], strict=True))
    assert all(r[6] == sha(texts[r[0]] or "") for r in rows)
    assert jobs.fill_in_documents(spark, f"{tables}/empty").count() == 0


def test_batches_can_be_cut_anywhere(monkeypatch):
    texts = pa.array(["añb😀c", "", None, "xyz", "12345678"] * 9)
    prefix, middle, form = (pa.array(v * 9) for v in ([2, None, None, 0, 3], [3, None, None, 3, 0], ["psm", "plain", "plain", "spm", "spm"]))
    expected = ["<P>añ<S><M>b😀c", "", "", "<S><P><M>xyz", "<S>45678<P>123<M>"] * 9
    for size in (1, 50, 1 << 22):
        monkeypatch.setattr(fill_in_middle, "SLICE", size)
        outputs = fill_in_middle._rearrange(texts[1:], prefix[1:], middle[1:], form[1:])
        assert outputs.to_pylist() == expected[1:]
        assert fill_in_middle._restore(outputs, form[1:]).to_pylist() == [t or "" for t in texts[1:].to_pylist()]


def is_near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def brute_force(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in counts if is_near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 5 * counts[w] else None for w, v in near.items()}
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_spellings_equal_brute_force(spark, monkeypatch):
    # Digests and written forms meet within one vocabulary.
    monkeypatch.setattr(spelling, "WRITTEN", 8)
    draw = random.Random(3)
    words = {"".join(draw.choice("aabé") for _ in range(draw.randint(5, 11))) for _ in range(500)}
    occurrences = [w for w in sorted(words) for _ in range(draw.choice([3, 5, 6, 25, 30, 150]))] + [None, "", "short"]
    long = "ab" * 30_000
    occurrences += [long] * 30 + [long[:100] + long[101:]] * 5 + [long[:-1] + "é"] * 5
    table = spark.createDataFrame([(w, 1, 2) for w in occurrences], "word string, n int, rank int")
    rows = {tuple(r) for r in spelling.group_spellings(table).collect()}
    expected = brute_force(occurrences)
    assert rows == expected
    assert any(r[1] and r[2] != r[1] for r in rows)
    assert spelling.group_spellings(table.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    text = "Ärger, STRAßE x2y don't ÀÉĀz ×÷"
    words = spark.createDataFrame([(text,), (None,)], "text string").select(spelling.words_in(F.col("text"))).collect()
    assert words[0][0] == ["Ärger", "straße", "x", "y", "don", "t", "ÀÉ", "z", "×÷"] and words[1][0] is None
