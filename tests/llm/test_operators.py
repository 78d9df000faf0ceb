"""Training-data operators against brute force, exact round trips and held-out texts.

All texts, conversations and vectors here are made up for the tests.
"""

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import byte_hashing, packing, repeats, shingle_join, vectors
from rollbook.llm.chat import format_conversations, read_learned, read_turns
from rollbook.llm.components import connected_components
from rollbook.llm.mixing import count_words, mix_sources, take_to_targets
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality import quality_score, train_quality_model
from rollbook.llm.repeats import remove_repeats
from rollbook.llm.sharding import interleave_into_shards
from rollbook.llm.shingle_join import join_similar_texts
from rollbook.llm.spot_signatures import likeness, similar_documents, spot_signatures
from rollbook.llm.toxicity import toxicity_score, train_toxicity_model
from rollbook.llm.vectors import near_duplicate_vectors

# Extra columns carry names that the operators use themselves.
DOCS = "doc_id long, text string, source string, key long, shard int, links long"
WORDS = "river stone bright follow market winter garden letter silver thunder window orange valley copper".split()


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) if i % 3 else "the" for i in range(words))


def odd_texts():
    long = prose(1, 4_000)
    base = prose(2, 300)
    shared = prose(3, 60)
    return [None, "", " ", "word", "é" * 150, "a" * 700, "ab" * 300, long, base, base, base.replace("the", "The", 1),
            base + " tail", shared + prose(4), prose(5) + shared, prose(6, 40) + shared[:-5] + "é", "\n\t", base]


def documents(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7, 7, 7) for i, t in enumerate(texts)]
    rows += rows[-1:] + [(None, prose(9), "s0", 7, 7, 7)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, odd_texts())


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_have_equal_counts_and_mixture(spark, odd, empty):
    rows = [(i, f"t{i}", "big" if i % 3 else f"s{i % 7}", 0, 0, 0) for i in range(1_000)]
    placed = interleave_into_shards(spark.createDataFrame(rows, DOCS), 7).toPandas()
    assert placed.groupby("shard").size().agg(["min", "max"]).tolist() == [142, 143]
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])
    mixture = placed.groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 4
    assert interleave_into_shards(odd, 4).count() == odd.count()
    assert interleave_into_shards(empty, 4).count() == 0


def test_mix_reaches_its_targets(spark, odd, empty):
    sizes = {"a": 400, "b": 100, "c": 30, None: 50}
    rows = [(i, " ".join(["w"] * (1 + i % 9)), s, 0, 0, 0) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], DOCS)
    taken = take_to_targets(docs, [1, 2, 3]).toPandas()
    per_source = taken.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"))
    assert (abs(per_source["target"] - per_source["taken"]) <= 1).all() and (taken["taken"] <= 3 * taken["size"]).all()
    # By hand: only c's share exceeds three times its size; a, b and null share the rest 1 : 2 : 1.
    rest = taken["size"].sum() - 3 * per_source.loc["c", "size"]
    assert per_source["target"].tolist() == pytest.approx([rest / 4, rest / 2, 3 * per_source.loc["c", "size"], rest / 4])
    mixed = mix_sources(docs, [1, 2, 3])
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(count_words("text"))).first()[0] == taken["taken"].sum()
    assert take_to_targets(odd, [1, 2, 3]).count() == odd.count() and take_to_targets(empty, [1]).count() == 0


def brute_links(texts, threshold=0.8):
    sets = [set(byte_hashing.shingle_hashes(t or "", 5).tolist()) for t in texts]
    near = lambda a, b: bool(a and b) and len(a & b) >= threshold * len(a | b) - 1e-9
    return [sum(near(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]


@pytest.mark.parametrize("block", [256, 3])
def test_text_links_equal_brute_force(spark, monkeypatch, odd, empty, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    edited = [" ".join(w if k != i else "changed" for k, w in enumerate(prose(20, 200).split())) for i in range(0, 120, 10)]
    texts = odd_texts() + edited + [prose(i) for i in range(30, 50)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = join_similar_texts(docs).orderBy("doc_id").toPandas()
    assert got["n_links"].tolist() == brute_links(texts)
    first = len(odd_texts())
    assert set(got["class_id"][first : first + len(edited)]) == {first}
    assert join_similar_texts(odd).count() == odd.count() and join_similar_texts(empty).count() == 0


@pytest.mark.parametrize("sketches", [4_096, 5])
def test_boilerplate_does_not_chain_texts_together(spark, monkeypatch, sketches):
    monkeypatch.setattr(shingle_join, "SKETCHES", sketches)
    shared = prose(300, 100)
    texts = [f"{shared} {prose(i, 110)}" for i in range(301, 701)]  # 0.3 alike; about 500 pairs meet in a tree
    texts += [t + " tail" for t in texts[:12]] + [texts[0].replace("river", "lake", n) for n in (1, 2, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = []
    found = shingle_join._candidates
    monkeypatch.setattr(shingle_join, "_candidates", lambda *a: groups.append(found(*a)) or groups[0])
    got = join_similar_texts(docs).orderBy("doc_id").toPandas()
    assert got["n_links"].tolist() == brute_links(texts)
    assert groups[0].groupBy("component").count().agg(F.max("count")).first()[0] <= 5


def test_copies_without_words_are_linked(spark):
    docs = spark.createDataFrame(list(enumerate(["-----", "-----", "*****", "", ""])), "doc_id long, text string")
    got = join_similar_texts(docs).orderBy("doc_id").toPandas()
    assert got["n_links"].tolist() == [1, 1, 0, 0, 0] and got["class_id"].tolist() == [0, 0, 2, 3, 4]


@pytest.mark.parametrize("block", [1_024, 16])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    points = np.concatenate([centres[i % 20] + rng.normal(size=16) * 0.28 for i in range(300)]).reshape(-1, 16)
    points = np.concatenate([points, np.repeat(points[:1], 40, 0), points[1:2] * 1e-3]).astype(np.float32)
    bad = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0]]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1_000 + i, b) for i, b in enumerate(bad)] + [(None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = near_duplicate_vectors(table.withColumn("key", F.lit(1))).toPandas()
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    known = got.dropna(subset="vec_id").set_index("vec_id").sort_index()
    assert known["n_links"].iloc[: len(points)].tolist() == near.sum(1).tolist()
    label = np.arange(len(points))
    for _ in range(len(points)):
        label = np.minimum(label, np.where(near, label, len(points)).min(1))
    assert known["component_id"].iloc[: len(points)].tolist() == label.tolist()
    assert (known.loc[1_000:, "n_links"] == 0).all() and len(got) == len(rows)
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("block", [4_096, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, odd, empty, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    texts = odd_texts() + [prose(60, 30)[:k] + prose(61, 90) + prose(62 + k, 30) for k in range(5)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    starts = {}
    for i, d in enumerate(data):
        for p in range(len(d) - 199):
            starts.setdefault(d[p : p + 200], []).append((i, p))
    gone = [np.zeros(len(d), bool) for d in data]
    for places in starts.values():
        if len(places) > 1:
            for i, p in places:
                gone[i][p : p + 200] = True
    want = {t: bytes(np.frombuffer(d, np.uint8)[~g]) for t, d, g in zip(texts, data, gone) if g.any()}
    cut = remove_repeats(docs)
    got = {r.text: bytes(r.kept) for r in docs.join(cut, F.xxhash64("text") == cut["text_key"]).collect()}
    assert got == want
    assert remove_repeats(odd).count() > 0 and remove_repeats(empty).count() == 0


def test_repeats_are_cut_from_rows_without_an_id(spark):
    shared = prose(80, 60)
    docs = spark.createDataFrame([(None, shared + prose(81)), (1, prose(82) + shared)], "doc_id long, text string")
    assert remove_repeats(docs).count() == 2


def test_packing_keeps_every_id_once(spark, odd, empty):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [*odd_texts(), "two<|endoftext|>parts", " " * 1_000_000 + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, folder, 256).toPandas()
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids)
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert (filled <= 256).all() and (filled < 256).sum() <= 1
    assert pack_documents(odd).agg(F.countDistinct("doc_id")).first()[0] == len(odd_texts())
    assert pack_documents(empty).count() == 0


def test_related_documents_share_windows_across_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(packing, "INDEX_ROWS", 40)
    draw = random.Random(3)
    names = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(30)] for _ in range(20)]
    texts = [" ".join(draw.choices(names[i % 20], k=20) + draw.choices(WORDS, k=20)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs.union(docs), window=512).toPandas()
    windows = [w["doc_id"].tolist() for _, w in pieces.groupby("sequence_id")]
    pairs = [a != b and a % 20 == b % 20 for w in windows for a, b in zip(w, w[1:])]
    assert np.mean(pairs) > 0.7
    # The second copy of a document is no neighbour of the first.
    assert np.mean([len(set(w)) == len(w) for w in windows]) > 0.9


def test_neighbours_are_found_by_all_terms():
    rarity, one = np.ones(1 << 16), lambda *terms: np.array(terms, np.uint16)
    # The first shares one rare term with the seed, the second its 20 others.
    rarity[:17] = 1.1
    terms = [one(*range(40)), one(0, 50), one(*range(17, 40))]
    index = packing.Bm25Index(terms, [np.ones(len(t), np.uint32) for t in terms], np.arange(3), packing.TermWeights(rarity, 20))
    assert index.neighbours(0, np.array([True, False, False])).tolist() == [2, 1]


def test_ranking_equals_the_formula():
    # Made-up documents over 300 terms, a few of them in most documents.
    draw = np.random.default_rng(4)
    documents = [np.unique(np.minimum(draw.geometric(0.02, 80), 299)).astype(np.uint16) for _ in range(200)]
    counts = [draw.integers(1, 5, len(d)).astype(np.uint32) for d in documents]
    rarity = draw.random(1 << 16)
    index = packing.Bm25Index(documents, counts, np.arange(200), packing.TermWeights(rarity, 100))
    assert len(index.common) and len(index.document)
    for seed in range(20):
        expected = []
        for terms, uses in zip(documents, counts, strict=True):
            length, own = uses.sum(), set(documents[seed].tolist())
            expected.append(sum(
                rarity[t] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * length / 100)) for t, n in zip(terms.tolist(), uses.tolist(), strict=True) if t in own))
        assert np.allclose(index.scores(seed), expected, rtol=1e-4)
        ranked = index.neighbours(seed, np.zeros(200, bool))
        assert np.all(np.diff(np.array(expected)[ranked]) <= 1e-3)


def test_neighbours_are_found_by_the_whole_document(spark):
    # What the long text says stands before its last full window.
    said = " ".join(f"{w}{i}" for i in range(9) for w in WORDS)
    texts = [said + " the" * 1_000, *[prose(i, 60) for i in range(200, 230)], said[:300]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, window=256).toPandas()
    rest = pieces[(pieces["doc_id"] == 0) & (pieces["sequence_id"] >= 0)]
    beside = pieces[pieces["sequence_id"] == rest["sequence_id"].iloc[0]].sort_values("offset")["doc_id"].tolist()
    assert beside[:2] == [0, 31]


def test_conversations_come_back_from_their_text(spark):
    hostile = ["[INST] a [/INST]</s>", r"[\INST]\\</s>", "<s", "\\", "[TURN]", "<\\\\s>x", None, "plain\ntext"]
    turns = [(c, t, ["user", "assistant", "system", None, "tool use"][(c + t) % 5], hostile[(c * 3 + t) % 8]) for c in range(8) for t in range(6)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(table).select("*", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("segments")).alias("learned"))
    for row in formatted.collect():
        own = [(r or "", x or "") for c, _, r, x in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.learned == "".join(x for r, x in own if r == "assistant")
    order = lambda roles: spark.createDataFrame([(1, i, r, "x") for i, r in enumerate(roles)], table.schema)
    assert format_conversations(order(["system", "user", "assistant", "user"])).first().valid
    assert not format_conversations(order(["user", "user"])).first().valid
    assert format_conversations(table.limit(0)).count() == 0


def test_fingerprints_follow_the_text(spark, odd):
    signed = odd.select("text", spot_signatures(F.col("text")).alias("s"))
    assert signed.where(F.size("s") == 0).count() == 0
    assert signed.groupBy("text").agg(F.countDistinct("s").alias("n")).where("n != 1").count() == 0
    base = prose(70, 600)
    pair = spark.createDataFrame([(base, base.replace("river", "lake", 3), prose(71, 600))], "a string, b string, c string")
    near, far = pair.select(*[likeness(spot_signatures(F.col("a")), spot_signatures(F.col(o))) for o in "bc"]).first()
    assert near > 0.9 and far < 0.3
    texts = [base, base.replace("river", "lake", 3), prose(71, 600), base]
    pairs = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(p.class_a, p.class_b) for p in pairs] == [(0, 1)]


def test_fingerprints_of_texts_without_common_words(spark):
    draw = random.Random(4)
    # Made-up words of no language, and rows of a table.
    words = ["".join(draw.choices("bdfgkmprtvz", k=5)) for _ in range(200)]
    rows = [f"{draw.randrange(10**6)};{draw.randrange(10**6)}" for _ in range(60)]
    for text in (" ".join(words), "\n".join(rows), "the start " + " ".join(words)):
        pair = spark.createDataFrame([(text, text[: len(text) * 9 // 10] + " changed")], "a string, b string")
        assert pair.select(likeness(spot_signatures(F.col("a")), spot_signatures(F.col("b")))).first()[0] > 0.8


@pytest.mark.parametrize("text", ["the ", "the of ", "river ", "- "])
def test_one_word_repeated_very_often_takes_no_time(spark, text):
    start = time.monotonic()
    row = spark.range(1).select(F.repeat(F.lit(text), 200_000).alias("t")).select(spot_signatures(F.col("t")).alias("s")).first()
    assert row.s and time.monotonic() - start < 30


def test_no_edit_makes_a_text_lose_its_likeness_at_once(spark):
    # From a text full of common words to one with hardly any, word by word.
    names = ["".join(random.Random(i).choices("bdfgkmprtvz", k=6)) for i in range(400)]
    texts = [" ".join("the" if i % 8 == 0 and i >= plain else n for i, n in enumerate(names)) for plain in range(0, 400, 8)]
    steps = spark.createDataFrame(list(zip(texts, texts[1:])), "a string, b string")
    assert min(r[0] for r in steps.select(likeness(spot_signatures(F.col("a")), spot_signatures(F.col("b")))).collect()) > 0.8


def accuracy(docs, scores, flags, cut):
    got = {r.doc_id: r.score >= cut for r in docs.select("doc_id", scores.alias("score")).collect()}
    return np.mean([got[i] == bool(f) for i, f in flags.items()])


def test_quality_and_toxicity_on_held_out_texts(spark, odd):
    # Made-up rude word in forms of which the tests keep some for later.
    forms = [f"zworg{end}" for end in ("", "s", "ish", "ed", "ing", "er", "est", "ly")]
    texts, good, toxic = [], {}, {}
    for i in range(400):
        text = prose(1_000 + i, 80)
        toxic[i], good[i] = int(i % 4 == 0), int(i % 3 != 0)
        if toxic[i]:
            text = text.replace("river", forms[i // 4 % (4 if i < 240 else 8)]) + " " + forms[i // 4 % (4 if i < 240 else 8)]
        texts.append(text if good[i] else "!! ".join(text.upper().split()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, good[i], toxic[i]) for i in range(240)], "doc_id long, quality int, toxic int")
    later = lambda flags: {i: f for i, f in flags.items() if i >= 240}
    quality, rude = train_quality_model(docs, labels), train_toxicity_model(docs, labels)
    assert accuracy(docs, quality_score(F.col("text"), quality), later(good), 0.3) > 0.97
    assert accuracy(docs, toxicity_score(F.col("text"), rude), later(toxic), 0.7) > 0.95
    scored = odd.select("text", quality_score(F.col("text"), quality).alias("q"), toxicity_score(F.col("text"), rude).alias("t"))
    assert scored.where("q between 0 and 1 and t between 0 and 1").count() == odd.count()
    blank = train_quality_model(docs, labels.limit(0)), train_toxicity_model(docs, labels.limit(0))
    assert docs.select(quality_score(F.col("text"), blank[0]).alias("q"), toxicity_score(F.col("text"), blank[1]).alias("t")).distinct().count() == 1


def test_text_hashes_do_not_depend_on_the_run():
    assert hashlib.md5(byte_hashing.shingle_hashes("The quick, brown fox jumps over", 5).tobytes()).hexdigest() == hashlib.md5(
        byte_hashing.shingle_hashes("the QUICK brown fox  jumps over", 5).tobytes()).hexdigest()


def test_pipeline_stages_keep_columns_with_any_name(spark):
    import corpus_pipeline

    base, shared = prose(1, 300), prose(2, 100)
    texts = [base, base, shared + prose(3), prose(4) + shared, None, ""]
    names = "_key long, _kept string, _Kept_ID long, _cut_key long, _kept_key string"
    docs = spark.createDataFrame([(i, t, "s", i, "k", i, i, "y") for i, t in enumerate(texts)], f"doc_id long, text string, source string, {names}")
    for stage, ids in [(corpus_pipeline.keep_one_of_each_class, [0, 2, 3, 4, 5]), (corpus_pipeline.cut_repeated_passages, range(6))]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        assert sorted(tuple(r)[3:] for r in out.collect()) == [(i, "k", i, i, "y") for i in ids]


def test_pipeline_stages_keep_one_copy_of_texts_without_an_id(spark):
    import corpus_pipeline

    once, named, own = prose(1, 300), prose(2, 300), prose(3, 300)
    rows = [(None, once), (None, once), (4, named), (None, named), (5, own), (5, own), (None, None), (None, ""), (6, None)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    left = {(None, once), (4, named), (5, own), (None, None), (None, ""), (6, None)}
    for stage in (kept, corpus_pipeline.cut_repeated_passages(spark, kept, "")):
        got = [(r.doc_id, r.text) for r in stage.collect()]
        assert len(got) == len(left) and set(got) == left
    assert {(r.doc_id, r.text) for r in corpus_pipeline.mix_to_weights(spark, kept, "").collect()} == {r for r in left if r[1]}
    for stage in (corpus_pipeline.keep_one_of_each_class, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix_to_weights):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_cut_passages_leave_whole_characters_in_one_python_step(spark, capsys):
    import corpus_pipeline

    # "é" and "ũ" share their last byte only, so the passage begins inside a character.
    shared = prose(1, 60)
    texts = ["one \u00e9" + shared + "1 a", "two \u0169" + shared + "2 b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "one 1 a", 1: "two 2 b"}
    cut.explain()
    plan = capsys.readouterr().out
    # Two steps in one task would be two Python processes, both of which stay.
    assert "MapInPandas" in plan and "EvalPython" not in plan
