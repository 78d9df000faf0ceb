"""Document fingerprints from chains of content words that follow very common words.

Running text is full of function words, menus and boilerplate are not, so chains
anchored at function words describe what a document says and little of what
surrounds it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common function words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in is that it was for as with be by on are this from at an a "
    "der die und das den von mit ist des ein eine nicht auf im zu dem "
    "le la les et du un une est que qui dans pour par sur au pas il "
    "el los las y en se con una su al lo como más es de"
).split()
#: Content words in a chain.
CHAIN = 2
#: Chains of any words, those with the smallest hashes, that a text has beside its anchored ones.
SAMPLED = 256


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words, branching on their first letter."""
    by_first: dict[str, list[str]] = {}
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        by_first.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in by_first.items())


def spot_signatures(text: Column, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The sorted distinct signatures (ints) of a text.

    A signature is a run of anchors with the content words after it, ``chain`` of
    them or fewer where the next anchor or the end comes first. Case and punctuation
    are ignored. To these come the ``SAMPLED`` runs of any ``chain`` words that have
    the smallest hashes, so tables and texts in languages without anchors stay alike
    when they are edited, too. A text without any word has itself as its only
    signature, so equal texts have equal signatures and every text, empty and null
    ones included, has one.
    """
    anchor = f"(?:{_any_of(anchors)}) "
    # A run of anchors at the end is a match, or the search would begin again at each of its words.
    anchored = F.lit(rf"(?<= )(?:{anchor})++(?:[^ ]++ (?:(?!{anchor})[^ ]++ ){{0,{chain - 1}}}+|$)")
    # Looking ahead consumes nothing, so a run starts at every word.
    every = F.lit(rf"(?<= )(?=([^ ]++ (?:[^ ]++ ){{0,{chain - 1}}}+))")
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    hashes = lambda chains: F.transform(chains, lambda c: F.hash(c))
    distinct = lambda found: F.sort_array(F.array_distinct(found))
    own = F.array(F.hash(F.coalesce(text, F.lit(""))))

    def signatures(words: Column) -> Column:
        sampled = F.slice(distinct(hashes(F.regexp_extract_all(words, every, F.lit(1)))), 1, SAMPLED)
        return distinct(F.concat(hashes(F.regexp_extract_all(words, anchored, F.lit(0))), sampled))

    # A lambda over a one-item array names the value, which Spark would otherwise compute at each use.
    named = F.transform(F.array(words), signatures)
    return F.transform(named, lambda f: F.when(F.size(f) > 0, f).otherwise(own))[0]


def as_fingerprint(signatures: Column) -> Column:
    """Signatures as one string of eight hex digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.right(F.concat(F.lit("0000000"), F.lower(F.hex(s))), F.lit(8))), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing where their sizes rule out ``at_least``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(shorter < longer * at_least, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different signature sets at least ``threshold`` alike.

    Takes ``doc_id`` and ``text``. Documents with equal sets form one class, named by
    its smallest ``doc_id``; returned are ``class_a`` < ``class_b`` and ``likeness``.

    Sets are partitioned by size so that similar ones lie in the same or the next
    partition. Inside it they meet on their rarest signatures only: two sets of
    sizes m and n that are t alike share one of the first m - ceil(t * m) + 1
    signatures of the smaller under any common order.
    """
    sets = (
        docs.select("doc_id", spot_signatures(F.col("text")).alias("signatures"))
        .groupBy("signatures").agg(F.min("doc_id").alias("class"))
        .withColumn("band", F.floor(F.log(F.size("signatures")) / F.lit(-math.log(threshold))))
    )
    counts = sets.select(F.explode("signatures").alias("s")).groupBy("s").agg(F.count("*").alias("uses"))
    ranked = (
        sets.select("class", "band", F.size("signatures").alias("n"), F.explode("signatures").alias("s"))
        .join(counts, "s").groupBy("class", "band", "n")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "s"))).alias("by_rarity"))
    )
    prefix = F.slice("by_rarity", F.lit(1), F.col("n") - F.ceil(F.col("n") * threshold - 1e-9).cast("int") + 1)
    probes = ranked.select("class", "band", F.explode(prefix).alias("p")).select("class", "band", F.col("p.s").alias("s"))
    left = probes.select(F.col("class").alias("x"), "s", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    pairs = left.join(probes.withColumnRenamed("class", "y"), ["band", "s"]).where("x != y").select(
        F.least("x", "y").alias("class_a"), F.greatest("x", "y").alias("class_b")).distinct()
    side = lambda name: sets.select(F.col("class").alias(f"class_{name}"), F.col("signatures").alias(name))
    return (
        pairs.join(side("a"), "class_a").join(side("b"), "class_b")
        .select("class_a", "class_b", likeness(F.col("a"), F.col("b"), threshold).alias("likeness"))
        .where(F.col("likeness") >= threshold)
    )
