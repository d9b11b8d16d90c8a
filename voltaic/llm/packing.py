"""Pack tokenized documents into training sequences of a fixed length, best fit first.

How documents pack depends only on their lengths, and there are no more lengths
than the sequence has places.  So the lengths are counted, patterns of lengths
are chosen on the counts (each used as often as they allow), and documents take
the places of the patterns by their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm import text_bytes
from voltaic.llm.scratch import Scratch
from voltaic.llm.tokens import encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
PLACES = ("length", "first", "uses", "times", "sequence", "offset")


def cut_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Tokenize ``text``, close it with ``end_id``, and cut what is longer than ``size`` into pieces of that size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            row = 0
            for texts in text_bytes.runs(batch["text"], 4 << 20):
                rows = []
                for ids in encode(texts):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    doc_id, row = batch["doc_id"][row].as_py(), row + 1
                    for piece, start in enumerate(range(0, len(ids), size)):
                        part = ids[start:start + size]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _PIECES, strict=True)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def _two_that_fit(gap: int, least: int, lengths: list[int], left: dict[int, int]) -> tuple[int, int] | None:
    """The two lengths still unpacked whose sum is largest within ``gap`` and above ``least``."""
    best, found = least, None
    for one in reversed(lengths):
        if 2 * one <= best:
            break
        at = bisect_right(lengths, min(one, gap - one)) - 1
        if at >= 0 and lengths[at] == one and left[one] < 2:
            at -= 1
        if at >= 0 and best < one + lengths[at] <= gap:
            best, found = one + lengths[at], (one, lengths[at])
            if best == gap:
                break
    return found


def choose_patterns(counts: dict[int, int], size: int) -> list[tuple[Counter, int]]:
    """Patterns of lengths that fill a sequence, with how often each is used; together they use up ``counts``.

    A pattern starts with the longest length left and takes the longest that
    still fits until none does.  Then its smallest length gives way to two
    unpacked ones, if two fill the gap it leaves more tightly.
    """
    left, lengths, patterns = dict(counts), sorted(counts), []
    while lengths:
        bin_, gap = [], size
        while (at := bisect_right(lengths, gap) - 1) >= 0:
            length = lengths[at]
            bin_.append(length)
            gap -= length
            left[length] -= 1
            if not left[length]:
                lengths.pop(at)
        if gap and len(bin_) > 1 and (two := _two_that_fit(gap + bin_[-1], bin_[-1], lengths, left)):
            back = bin_.pop()
            if not left[back]:
                lengths.insert(bisect_right(lengths, back), back)
            left[back] += 1
            for length in two:
                bin_.append(length)
                left[length] -= 1
                if not left[length]:
                    lengths.remove(length)
        pattern = Counter(bin_)
        more = min(left[length] // uses for length, uses in pattern.items())
        for length, uses in pattern.items():
            left[length] -= more * uses
            if more and not left[length]:
                lengths.remove(length)
        patterns.append((pattern, 1 + more))
    return patterns


def _places(patterns: list[tuple[Counter, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Per length of each pattern: which ranks it takes and where they go."""
    taken, rows, sequence = Counter(), [], 0
    for pattern, times in patterns:
        offset = 0
        for length, uses in pattern.items():
            rows.append((length, taken[length], uses, times, sequence, offset))
            taken[length] += uses * times
            offset += uses * length
        sequence += times
    return rows


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` (a stored table with ``doc_id``, ``piece``, ``length``) with ``sequence_id`` and ``offset``.

    The driver holds one count per length and the chosen patterns: their
    number is bounded by ``size``, not by the rows.
    """
    spark = pieces.sparkSession
    counts = {int(length): n for length, n in pieces.groupBy("length").count().collect()}
    rows = np.array(_places(choose_patterns(counts, size)), np.int64).reshape(-1, len(PLACES))
    places = F.broadcast(spark.createDataFrame(pa.table(dict(zip(PLACES, rows.T, strict=True)))))  # an Arrow table needs no Python worker

    # Rank within a length, counted in parts so that no length is ranked by one task.
    parts = 64 + sum(counts.values()) // 1_000_000
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = parted.groupBy("length", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).drop("count")
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = parted.withColumn("inside", inside).join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("inside"))
    rank = F.col("rank") - F.col("first")
    return (ranked.join(places, "length").where((rank >= 0) & (rank < F.col("uses") * F.col("times")))
            .select(*[F.col(c) for c in pieces.columns],
                    (F.col("sequence") + F.floor(rank / F.col("uses"))).alias("sequence_id"),
                    (F.col("offset") + rank % F.col("uses") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``; others are ignored) in sequences of at most ``size`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset.  A null or empty text holds just the end id.  Repeated rows are
    packed each; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    return pack(scratch.save(cut_pieces(docs, tokenizer, size, end_id), "pieces"), size)
