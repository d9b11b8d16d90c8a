"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits, each set if more than half of the text's word
shingles have it set in their XXH64 hash.  To find fingerprints within a few
bits without comparing all, each is mapped to a point: the number of set bits
in each of its 16 segments.  One differing bit moves the point by one step, so
the Manhattan distance of two points never exceeds the bit distance.  Points
sit on a grid of unit cells; every point enters its own cell and those within
half the distance, so two close points meet in a cell between them.  Pairs that
meet are verified on their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.components import connected_components
from voltaic.llm.scratch import Scratch, quoted, spare_name

SEGMENTS = 16
_WIDTH = 64 // SEGMENTS
_CHUNK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number; zero without words."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle_words + 1)
    spans = map(slice, begins[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, _CHUNK):
        part = hashes[first:first + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, row: Column | None = None) -> DataFrame:
    """(doc_id, row, bits) of every row; ``row`` is a number to know it by, or null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(bits, pa.int64())], ["doc_id", "row", "bits"])

    number = (F.lit(None) if row is None else row).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), number.alias("row"), "text").mapInArrow(run, "doc_id long, row long, bits long")


def _cell(bits: Column) -> Column:
    """The point of a fingerprint: four bits for the count of each segment, side by side."""
    counts = [F.shiftleft(F.bit_count(F.shiftrightunsigned(bits, s * _WIDTH).bitwiseAND(F.lit(2**_WIDTH - 1))).cast("long"), 4 * s)
              for s in range(SEGMENTS)]
    out = counts[0]
    for count in counts[1:]:
        out = out.bitwiseOR(count)
    return out


def _steps(distance: int) -> list[int]:
    """What to add to a cell to reach every cell within ``distance`` steps; zero first."""
    found = {0: None}
    for _ in range(distance):
        found |= dict.fromkeys(x + sign * (1 << 4 * s) for x in list(found) for s in range(SEGMENTS) for sign in (1, -1))
    return list(found)


def close_pairs(bits: DataFrame, max_distance: int) -> DataFrame:
    """(one, other) for all pairs of distinct values in column ``bits`` that differ in at most ``max_distance`` bits."""
    steps = F.array(*[F.lit(x).cast("long") for x in _steps((max_distance + 1) // 2)])
    cells = (bits.withColumn("home", _cell(F.col("bits")))
             .select("bits", "home", F.posexplode(steps).alias("step", "by"))
             .select("bits", (F.col("step") == 0).alias("own"), (F.col("home") + F.col("by")).alias("cell")))
    one, other = cells.alias("one"), cells.alias("other")
    apart = F.bit_count(F.col("one.bits").bitwiseXOR(F.col("other.bits")))
    # Two with the same home meet in all their cells: only the home counts.
    once = F.col("one.own") | (_cell(F.col("one.bits")) != _cell(F.col("other.bits")))
    met = (F.col("one.cell") == F.col("other.cell")) & (F.col("one.bits") < F.col("other.bits")) & (apart <= max_distance) & once
    # A cell table is many times the stored one, by whose size Spark would choose to broadcast it.
    return one.join(other.hint("merge"), met).select(F.col("one.bits").alias("one"), F.col("other.bits").alias("other"))


def _rooted(distinct: DataFrame, max_distance: int, scratch: Scratch) -> DataFrame:
    """``distinct``, which has each fingerprint once in ``bits``, with the ``root`` that linked fingerprints share."""
    roots = connected_components(close_pairs(distinct.select("bits"), max_distance), scratch)
    return (distinct.join(roots, distinct["bits"] == roots["node"], "left")
            .select(*[distinct[c] for c in distinct.columns], F.coalesce("component", "bits").alias("root")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, bits, component_id) of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``max_distance`` bits apart.  Null and empty texts
    have fingerprint zero and link like any other.  Repeated rows share their
    group; a group of rows whose ids are all null has a null id.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    marked = scratch.save(fingerprints(docs, shingle_words), "fingerprints")
    distinct = scratch.save(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct")
    rooted = _rooted(distinct, max_distance, scratch)
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = scratch.save(rooted.join(groups, "root").select("bits", "component_id"), "groups")
    scratch.drop("distinct")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Exactly one row of each near-duplicate group, with all columns of ``docs``.

    It is the one with the smallest ``doc_id``, then the smallest hash of the
    whole row; null ids come last.  Rows are told apart by id and hash, so ids
    may repeat or be null.
    """
    scratch, row = Scratch(docs.sparkSession, "one-of-each"), spare_name(docs, "row")
    number = F.xxhash64(*[x for c in map(quoted, docs.columns) for x in (F.col(c).isNull(), F.col(c))])
    marked = scratch.save(fingerprints(docs, shingle_words, number), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    distinct = scratch.save(marked.groupBy("bits").agg(first), "distinct")
    chosen = scratch.save(_rooted(distinct, max_distance, scratch).groupBy("root").agg(F.min("first").alias("first"))
                          .select("first.doc_id", "first.row"), "chosen")
    repeated = scratch.save(marked.groupBy("doc_id", "row").count().where("count > 1").select("doc_id", "row"), "repeated")

    def same(one: DataFrame, other: DataFrame, name: str) -> Column:
        return (one[name] == other["row"]) & one["doc_id"].eqNullSafe(other["doc_id"])

    single = scratch.save(chosen.join(repeated, same(chosen, repeated, "row"), "left_anti"), "single")
    several = scratch.save(chosen.join(repeated, same(chosen, repeated, "row"), "left_semi"), "several")
    scratch.drop("fingerprints", "distinct", "chosen", "repeated")
    numbered = docs.withColumn(row, number)
    once = numbered.join(single, same(numbered, single, row), "left_semi")
    copies = numbered.join(several, same(numbered, several, row), "left_semi").dropDuplicates(["doc_id", row])
    return once.union(copies).drop(row)
