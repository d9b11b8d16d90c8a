"""Find documents that contain items of a benchmark, whole or slightly changed.

Everything is a DataFrame operation.  A window of an item's size is similar to
it only if they share shingles, so the shared ones say where windows must lie.
Each window's SimHash is then held against the item's, block by block of bits:
two fingerprints within ``max_distance`` bits agree on at least one of
``max_distance + 1`` blocks.  What passes is verified by the exact weighted
similarity of the shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.scratch import Scratch

#: Most shingles of benchmark items that are sent to every executor (24 bytes each); a larger benchmark is shuffled.
BROADCAST_SHINGLES = 1_000_000


def _with(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)`` with ``value`` computed once, however often ``make`` names it."""
    return F.get(F.transform(F.array(value), make), 0)


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _shingles(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; of all words if there are fewer."""
    def hashed(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))),
                           lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(size)]))
        return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<bigint>"))

    return _with(_words(text), hashed)


def _fingerprint(shingles: Column) -> Column:
    """SimHash: a bit is set if over half of the shingles, repeats included, have it set."""
    def bit(at: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, x: n + F.getbit(x, at).cast("int"))
        return F.when(2 * ones > F.size(shingles), F.lit("1")).otherwise(F.lit("0"))

    high, low = (F.conv(F.concat_ws("", F.transform(F.sequence(F.lit(first + 31), F.lit(first)), bit)), 2, 10).cast("long") for first in (32, 0))
    return F.shiftleft(high, 32).bitwiseOR(low)


def _agree(one: Column, other: Column, count: int) -> Column:
    """Whether two fingerprints have the same bits in any of ``count`` blocks."""
    edges = [64 * i // count for i in range(count + 1)]
    masks = F.array(*[F.lit(((1 << high) - (1 << low) + 2**63) % 2**64 - 2**63) for low, high in zip(edges, edges[1:], strict=False)])
    return _with(one.bitwiseXOR(other), lambda apart: F.exists(masks, lambda mask: apart.bitwiseAND(mask) == 0))


def _short_matches(docs: DataFrame, items: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, item, start) where an item with fewer words than a shingle stands in a document as it is."""
    sizes = [row[0] for row in items.where(F.col("n_words") < shingle_words).select("n_words").distinct().collect()]
    found = None
    for size in sizes:  # fewer than ``shingle_words`` sizes
        short = items.where(F.col("n_words") == size).select("item", F.get("shingles", 0).alias("shingle"))
        rows = (docs.select("doc_id", F.posexplode(_shingles(F.col("text"), size)).alias("start", "shingle"))
                .join(short, "shingle").groupBy("doc_id", "item").agg(F.min("start").alias("start")))
        found = rows if found is None else found.union(rows)
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8,
                       max_distance: int = 21) -> DataFrame:
    """(doc_id, item_id, similarity, distance, start_word, n_words): the most similar window of a document for each item it contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored.  Null and empty texts match nothing, nor do rows with a null
    id.  Repeated rows count once; texts that share an item_id are all searched
    for.  Similarity is the number of shingles in common over the number in
    either, repeats included.  An item shorter than a shingle must stand in the
    document word for word.  ``max_distance`` leaves room for about four standard
    deviations of the distance that ``min_similarity`` allows.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    shingled = docs.select("doc_id", _shingles(F.col("text"), shingle_words).alias("shingles"))
    items = scratch.save(benchmark.where("item_id is not null").select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", F.size(_words(F.col("text"))).alias("n_words"), _shingles(F.col("text"), shingle_words).alias("shingles"))
                         .where("n_words > 0").dropDuplicates(["item"]), "items")
    grams = items.where(F.col("n_words") >= shingle_words).select("item", F.posexplode("shingles").alias("at", "shingle"))

    few = grams.count() <= BROADCAST_SHINGLES
    shared = (shingled.select("doc_id", F.posexplode("shingles").alias("place", "shingle"))
              .join(F.broadcast(grams) if few else grams, "shingle")
              .select("doc_id", "item", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start")).distinct())
    windows = scratch.save(shared, "windows")

    marks = items.select("item", "n_words", F.size("shingles").alias("n_item"), _fingerprint(F.col("shingles")).alias("item_bits"))
    asked = windows.join(marks, "item").groupBy("doc_id").agg(F.collect_set(F.struct("item", "start", "n_words", "n_item", "item_bits")).alias("asked"))
    cut = (shingled.join(asked, "doc_id").select("doc_id", "shingles", F.explode("asked").alias("w"))
           .select("doc_id", "w.*", F.slice("shingles", F.col("w.start") + 1, F.col("w.n_item")).alias("window")).distinct())
    marked = scratch.save(cut.withColumn("bits", _fingerprint(F.col("window"))), "marked")
    near = (marked.where(_agree(F.col("bits"), F.col("item_bits"), max_distance + 1))
            .withColumn("distance", F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits")))).where(F.col("distance") <= max_distance))

    key = ["doc_id", "item", "start", "n_words", "n_item", "distance"]
    in_window = (near.select(*key, F.size("window").alias("n_window"), F.explode("window").alias("shingle"))
                 .groupBy(*key, "n_window", "shingle").agg(F.count("*").alias("here")))
    in_item = grams.groupBy("item", "shingle").agg(F.count("*").alias("there"))
    common = (in_window.join(in_item, ["item", "shingle"]).groupBy(*key, "n_window")
              .agg(F.sum(F.least("here", "there")).alias("common")))
    similarity = F.col("common") / (F.col("n_window") + F.col("n_item") - F.col("common"))
    matches = common.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity).select("doc_id", "item", "similarity", "start", "distance", "n_words")
    short = _short_matches(docs, items, shingle_words)
    if short is not None:
        matches = matches.union(short.join(items.select("item", "n_words"), "item")
                                .select("doc_id", "item", F.lit(1.0), "start", F.lit(0), "n_words"))
    return (matches.join(items.select("item", "item_id"), "item")
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("first"), "distance", "n_words")).alias("best"))
            .select("doc_id", "item_id", "best.similarity", "best.distance", (-F.col("best.first")).alias("start_word"), "best.n_words"))
