"""Phrases of two to four words that keep together, per language.

The frequent words of a text are numbered by falling frequency.  Counting pairs of neighbours then
means counting points in a plane whose common pairs crowd into one corner, so
the plane is cut into square tiles: crowded tiles are counted in a dense array,
the rest by sorting (``count_pairs``).  Frequent pairs are numbered in the same
way and take the place of words.  Two of them that overlap are a phrase of three
words, and so on: each length is one more round of the same counting.

Texts are held in blocks of about ``BLOCK_BYTES``.  A block lists each of its
pairs once, so no pair has more rows than there are blocks, however common it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.scratch import Scratch, split_count
from voltaic.llm.text_bytes import flat, lower_ascii, runs

#: Bytes of text that are counted at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22
#: A tile has at least 2**TILE_BITS numbers a side.
TILE_BITS = 9

_BLANK, _BREAK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\v\f\r")] = _BREAK


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order with A-Z lowered, and for each whether a piece begins with it."""
    data, offsets = flat(texts)
    kinds = _KINDS[data]
    ink = kinds == 0
    heads = offsets[:-1][offsets[1:] > offsets[:-1]]
    first = ink.copy()
    first[1:] &= ~ink[:-1]
    first[heads] = ink[heads]
    starts = np.flatnonzero(first)
    letters = lower_ascii(data[ink])
    bounds = np.append(np.cumsum(ink, dtype=np.int64)[starts] - 1, len(letters))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(letters)))
    breaks = (kinds == _BREAK).astype(np.int64)
    breaks[heads] += 1
    return words, np.diff(np.cumsum(breaks)[starts], prepend=0) > 0


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs as ``left << 32 | right``, in no order, and how often each occurs.

    Numbers are ranks from 0 below 2**31.  A tile is counted densely if it
    holds at least one pair for every eight places.
    """
    if not len(left):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left, right = left.astype(np.int64), right.astype(np.int64)
    bits = max(TILE_BITS, int(max(left.max(), right.max())).bit_length() - 10)
    side, across = 1 << bits, (int(right.max()) >> bits) + 1
    tile = (left >> bits) * across + (right >> bits)
    crowded = np.bincount(tile) >= side * side // 8
    codes, counts = [], []
    for number in np.flatnonzero(crowded):
        inside = tile == number
        cells = np.bincount((left[inside] & side - 1) << bits | right[inside] & side - 1, minlength=side * side)
        filled = np.flatnonzero(cells)
        codes.append(((number // across << bits) + (filled >> bits)) << 32 | (number % across << bits) + (filled & side - 1))
        counts.append(cells[filled])
    rest = ~crowded[tile]
    ordered = np.sort(left[rest] << 32 | right[rest])
    at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    return np.concatenate([*codes, ordered[at]]), np.concatenate([*counts, np.diff(np.append(at, len(ordered)))])


def _new_block() -> int:
    return int.from_bytes(os.urandom(8)) >> 1


def _read_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Texts as blocks of one language: numbers of words with -1 between pieces, and each word with its count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for texts in runs(batch["text"].filter(pc.equal(batch["lang"], lang)), block_bytes):
                    words, begins = split_pieces(texts)
                    if len(words):
                        coded = words.dictionary_encode()
                        numbers = coded.indices.to_numpy(zero_copy_only=False)
                        units = np.insert(numbers, np.flatnonzero(begins), -1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([_new_block()]), pa.array([lang], pa.string()), pa.array([_pack(units)], pa.binary()),
                             pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary.cast(pa.string())),
                             pa.array([np.bincount(numbers)], pa.list_(pa.int64()))], ["block", "lang", "units", "words", "counts"])

    return docs.mapInArrow(run, "block long, lang string, units binary, words array<string>, counts array<long>")


def _pack(units: np.ndarray) -> bytes:
    """Small numbers with equal bytes brought together, compressed: blocks travel once for every length of phrases."""
    return zstandard.ZstdCompressor(level=1).compress(units.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def _local(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The places of ``wanted`` in ``ids``."""
    order = np.argsort(ids)
    return order[np.searchsorted(ids[order], wanted)]


def _renumber(blocks: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Blocks with what ``found`` names as units: numbers within the block by falling ``a``, and their ids.

    ``keys`` are the columns by which ``found`` knows what stands in a block: the
    number of a word, or the ids of two neighbouring units.
    """
    known = found.groupBy("block").agg(*[F.collect_list(c).alias(c) for c in (*keys, "id", "a")])
    paired = len(keys) == 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                units = _unpack(batch["units"][i]).astype(np.int64)
                *named, ids, counts = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in (*keys, "id", "a"))
                if paired:
                    both = (units[:-1] >= 0) & (units[1:] >= 0)
                    units = np.append(np.where(both, units[:-1] << 32 | units[1:] & 0xFFFFFFFF, -1), -1)
                    old = np.frombuffer(batch["ids"][i].as_buffer(), np.int64)
                    named = [_local(old, named[0]) << 32 | _local(old, named[1])]
                common, order = np.lexsort((ids, -counts)), np.argsort(named[0])
                rank = np.empty(len(ids), np.int64)
                rank[common] = np.arange(len(ids))
                codes, rank = named[0][order], rank[order]
                at = np.minimum(np.searchsorted(codes, units), len(codes) - 1)
                yield pa.RecordBatch.from_arrays([batch["block"].slice(i, 1), pa.array([_pack(np.where(codes[at] == units, rank[at], -1))], pa.binary()),
                                                  pa.array([ids[common].tobytes()], pa.binary())], ["block", "units", "ids"])

    held = ["block", "units", "ids"] if paired else ["block", "units"]
    return blocks.select(*held).join(known, "block").mapInArrow(run, "block long, units binary, ids binary")


def _count_neighbours(blocks: DataFrame) -> DataFrame:
    """(block, left, right, n): each pair of neighbouring units of a block, once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, units, ids in zip(batch["block"], batch["units"], batch["ids"], strict=True):
                units, ids = _unpack(units), np.frombuffer(ids.as_buffer(), np.int64)
                both = np.flatnonzero((units[:-1] >= 0) & (units[1:] >= 0))
                codes, counts = count_pairs(units[both], units[both + 1])
                for first in range(0, len(codes), 1 << 16):
                    part = codes[first:first + (1 << 16)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), block.as_py())), pa.array(ids[part >> 32]), pa.array(ids[part & 0xFFFFFFFF]),
                                                      pa.array(counts[first:first + (1 << 16)])], ["block", "left", "right", "n"])

    return blocks.mapInArrow(run, "block long, left long, right long, n long")


def _frequent(counted: DataFrame, keys: list[str], min_count: int) -> DataFrame:
    """Rows of keys whose ``n`` adds up to ``min_count`` or more, with that sum as ``a`` and an ``id`` of the key; ``first`` marks one row of each.

    One shuffle serves the sums and the way back to the blocks.  Ids hold only for one reading of the result, so store it.
    """
    same = Window.partitionBy(*keys)
    numbered = counted.repartition(*keys).withColumn("row", F.monotonically_increasing_id())
    summed = numbered.withColumn("a", F.sum("n").over(same)).withColumn("id", F.min("row").over(same))
    return summed.where(F.col("a") >= min_count).withColumn("first", F.col("row") == F.col("id")).drop("row", "n")


def _phrases(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent pairs of neighbouring units as phrases, one word longer than the units.

    ``fronts`` has the counts of the first word, the first two words and so on,
    ``backs`` those of the last word, the last two and so on.
    """
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("words").alias("begin"), "fronts")
    right = shorter.select(F.col("id").alias("right"), F.col("words").alias("end"), "backs")
    whole = F.array("a")
    return pairs.join(left, "left").join(right, "right").select(
        "id", "left", "right", "lang", F.concat("begin", F.slice("end", -1, 1)).alias("words"), "a",
        F.concat("fronts", whole).alias("fronts"), F.concat("backs", whole).alias("backs"))


def _weakest_cut() -> Column:
    """The cut of a phrase with the lowest score, then the fewest words before it; exact at any size of the counts."""
    return F.expr("""
        array_min(transform(sequence(1, size(words) - 1), k -> struct(
            cast(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))
                 div (cast(fronts[k - 1] as decimal(19, 0)) + cast(backs[size(words) - k - 1] as decimal(19, 0))) as bigint) as score,
            k, fronts[k - 1] as l, backs[size(words) - k - 1] as r)))""")


def mine_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, per_lang: int = 2000, cover_pct: int = 80,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language whose words most keep together.

    Words are lower-cased (A-Z), parted by spaces and tabs; phrases do not cross
    line ends or any of ``.,;:!?``.  A phrase occurs ``a`` times, at least
    ``min_count``; its parts at the weakest cut ``l`` and ``r`` times; the language
    has ``n`` words.  The score is 2,000,000 a / (l + r), rounded down: a million
    if neither part ever stands without the other.  A phrase is left out if a
    longer one contains it in ``cover_pct`` percent of its occurrences.  The best
    ``per_lang`` are returned; equal scores go by ``a``, then by the phrase.

    ``docs`` has text and lang; other columns are ignored.  A null text is
    empty, a null lang is ``und``.  Repeated rows count again.  Without frequent
    phrases the result is empty.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = scratch.save(_read_blocks(texts, block_bytes), "texts")
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "entry")).select(
        "block", F.col("code").cast("long"), "lang", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    totals = scratch.save(blocks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y).alias("n"))
                          .groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    found = scratch.save(_frequent(listed, ["lang", "word"], min_count), "found-1")
    units = scratch.save(found.where("first").select("id", "lang", F.array("word").alias("words"), "a", F.array("a").alias("fronts"),
                                                     F.array("a").alias("backs")), "phrases-1")
    levels = []
    for length in range(2, max_words + 1):
        blocks = scratch.save(_renumber(blocks, found, ["left", "right"] if length > 2 else ["code"]), f"units-{length}")
        scratch.drop("texts", f"units-{length - 1}", f"found-{length - 1}")
        found = scratch.save(_frequent(_count_neighbours(blocks), ["left", "right"], min_count), f"found-{length}")
        units = scratch.save(_phrases(found.where("first"), units), f"phrases-{length}")
        levels.append(units)
    scratch.drop(f"units-{max_words}", f"found-{max_words}")

    kept = None
    for phrases, longer in zip(levels, [*levels[1:], None], strict=True):
        if longer is not None:  # what the next length does not cover, no greater length does
            around = (longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("within"))
                      .groupBy("id").agg(F.max("within").alias("within")))
            covered = F.col("within").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * cover_pct
            phrases = phrases.join(around, "id", "left").where(~F.coalesce(covered, F.lit(False)))
        rows = phrases.select("lang", F.array_join("words", " ").alias("phrase"), "a", _weakest_cut().alias("cut"))
        kept = rows if kept is None else kept.union(rows)
    best = [F.desc("cut.score"), F.desc("a"), "phrase"]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(split_count(docs.sparkSession)))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= per_lang)
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
