"""Cut long passages that occur more than once in a corpus.

A byte goes if any string of ``min_bytes`` bytes that covers it also starts
somewhere else, in the same text or another.  Sorting every suffix of a corpus
is not needed for that.  Each place where such a string can start has an
anchor: the 8-byte gram with the least hash among the first ``WINDOW`` places of
the string.  The anchor depends on the string alone, so equal strings have
their anchors at the same distance.  Neighbouring starts share an anchor; such a
stretch is one row with two hashes: what follows the anchor in all its strings
(``key``) and everything its strings cover (``whole``).

* A key that occurs once rules out the whole stretch.
* A ``whole`` that occurs twice proves the whole stretch.
* What is left are the edges of repeated passages.  There every start is hashed
  by itself, once for each distinct content.

Passages can also be measured in words, since one of fifty words may be short in
bytes.  Then the same is done on the sequence of words, whatever white space
stands between them.  The places of a text are numbered through: first its bytes,
then its words.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.scratch import Scratch, quoted, spare_name
from voltaic.llm.text_bytes import SMALL_RUN, find_words, flat, mix, prefix_hash, runs, span_hash

#: Starts that share the choice of an anchor, in bytes and in words; powers of two.
WINDOW = 128
WORD_WINDOW = 16
_GRAM = 8
_WORD_GRAM = 2
_HOT = 10_000


class _Least(NamedTuple):
    """The least length of a passage; ``words`` is 0 if only bytes count."""

    bytes: int
    words: int


def _word_hashes(data: np.ndarray, offsets: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums over the words of all texts, and where each text's words begin."""
    starts, ends, text = find_words(data, offsets)
    return prefix_hash(span_hash(prefix, starts, ends)), np.searchsorted(text, np.arange(len(offsets)))


def _stretches(prefix: np.ndarray, offsets: np.ndarray, least_size: int, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Text number, first start, number of starts, key and whole of every stretch."""
    sizes = np.diff(offsets)
    room = np.maximum(sizes - least_size + 1, 0)
    text = np.repeat(np.arange(len(room)), room)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room) + np.repeat(offsets[:-1], room)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(prefix) - gram)
    least = (span_hash(prefix, at, at + gram) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width = 1
    while width < window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    count = np.diff(np.append(first, len(starts)))
    begin, anchor = starts[first], anchor[first]
    key = span_hash(prefix, anchor, anchor + least_size - window)
    whole = span_hash(prefix, begin, begin + count - 1 + least_size)
    return text[first], begin - offsets[text[first]], count, key, mix(whole + (anchor - begin).astype(np.uint64))


def _all_stretches(texts: pa.Array, least: _Least) -> tuple[np.ndarray, ...]:
    """Stretches of bytes, then those of words."""
    data, offsets = flat(texts)
    prefix = prefix_hash(data)
    found = _stretches(prefix, offsets, least.bytes, WINDOW, _GRAM)
    if not least.words:
        return found
    text, start, *others = _stretches(*_word_hashes(data, offsets, prefix), least.words, WORD_WINDOW, _WORD_GRAM)
    return tuple(map(np.concatenate, zip(found, (text, start + np.diff(offsets)[text], *others), strict=True)))


def _row_id() -> Column:
    return F.xxhash64("doc_id", "text")


def _find_stretches(docs: DataFrame, least: _Least) -> DataFrame:
    names = ["row", "start", "count", "key", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, row = 0, batch["row"].to_numpy(zero_copy_only=False)
            for texts in runs(batch["text"], SMALL_RUN):
                text, start, count, key, whole = _all_stretches(texts, least)
                yield pa.RecordBatch.from_arrays([pa.array(row[done + text]), pa.array(start, pa.int64()), pa.array(count, pa.int64()),
                                                  pa.array(key.astype(np.uint64).view(np.int64)), pa.array(whole.astype(np.uint64).view(np.int64))], names)
                done += len(texts)

    return docs.select(_row_id().alias("row"), "text").mapInArrow(run, "row long, start long, count long, key long, whole long")


def _hash_starts(docs: DataFrame, probes: DataFrame, least: _Least) -> DataFrame:
    """Every start of the probed stretches with the hash of its string."""
    asked = probes.groupBy("row").agg(F.collect_list(F.struct("start", "count", "many")).alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, asked in zip(batch["row"], batch["text"], batch["asked"], strict=True):
                start, count, many = (np.asarray(x) for x in asked.values.flatten())
                data = np.frombuffer(text.as_buffer(), np.uint8)
                prefix = prefix_hash(data)
                at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                in_words = at >= len(data)
                hashes = np.empty(len(at), np.uint64)
                hashes[~in_words] = span_hash(prefix, at[~in_words], at[~in_words] + least.bytes)
                if in_words.any():
                    word = at[in_words] - len(data)
                    hashes[in_words] = span_hash(_word_hashes(data, np.array([0, len(data)]), prefix)[0], word, word + least.words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row.as_py())), pa.array(at), pa.array(np.repeat(many.astype(bool), count)),
                     pa.array(hashes.view(np.int64))], ["row", "start", "many", "hash"])

    return docs.select(_row_id().alias("row"), "text").join(asked, "row").mapInArrow(run, "row long, start long, many boolean, hash long")


def _shared(stretches: DataFrame, keys: DataFrame) -> DataFrame:
    """Stretches whose key is in ``keys``, with its columns.

    At most ``_HOT`` keys can have over one in ``_HOT`` of all rows.  Those are sent
    to every task, so a key that holds a third of the rows is no single task's work.
    """
    hot = keys.where(F.col("n") > stretches.count() / _HOT)
    common = stretches.join(F.broadcast(hot), "key")
    others = stretches.join(F.broadcast(hot.select("key")), "key", "left_anti").join(keys, "key")
    return common.union(others.select(common.columns))


def repeated_spans(docs: DataFrame, least: _Least, scratch: Scratch, spare_first: bool = False) -> DataFrame:
    """(row, spans): per text, the stretches (start, count, spared) of places where a repeated string starts.

    With ``spare_first`` the places where each string starts for the first time, by row and start, are listed as spared too.
    """
    stretches = scratch.save(_find_stretches(docs, least), "stretches")
    place = F.struct("row", "start", "count")
    keys = scratch.save(stretches.groupBy("key").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"), F.min(place).alias("first"))
                        .where("n > 1").select("key", "n", (F.col("low") != F.col("high")).alias("mixed"), "first"), "keys")
    shared = scratch.save(_shared(stretches, keys).drop("n", "first"), "shared")
    scratch.drop("stretches")

    mixed = shared.where("mixed")
    contents = scratch.save(mixed.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(place).alias("place")), "contents")
    copied = mixed.join(contents.where("n > 1").select("key", "whole"), ["key", "whole"])
    starts = scratch.save(_hash_starts(docs, contents.select("place.*", (F.col("n") > 1).alias("many")), least), "starts")
    again = (starts.groupBy("hash").agg(F.sum(F.when(F.col("many"), 2).otherwise(1)).alias("n"), F.min(F.struct("row", "start")).alias("first"))
             .where("n > 1").select("hash", "first"))
    if spare_first:
        again = scratch.save(again, "again")
    edges = starts.where("not many").join(again, "hash").select("row", "start", F.lit(1).cast("long").alias("count"))

    proven = shared.where("not mixed").select("row", "start", "count").union(copied.select("row", "start", "count")).union(edges)
    proven = proven.withColumn("spared", F.lit(False))
    if spare_first:
        whole = keys.where("not mixed").select("first.*")
        proven = proven.union(whole.union(again.select("first.*", F.lit(1).cast("long"))).withColumn("spared", F.lit(True)))
    return scratch.save(proven.groupBy("row").agg(F.collect_list(F.struct("start", "count", "spared")).alias("spans")), "spans")


def _cover(n: int, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Marks the places of 0 to n - 1 that any of the stretches covers."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + count, -1)
    return np.cumsum(change[:-1]) > 0


def _passages(data: np.ndarray, spans: pa.ListScalar, least: _Least) -> np.ndarray:
    """Marks the bytes of one text that repeated passages cover; a word goes with the white space after it."""
    start, count, spared = (x.to_numpy(zero_copy_only=False) for x in spans.values.flatten())
    size = int((start + count).max())
    at = np.flatnonzero(_cover(size, start[~spared], count[~spared]) & ~_cover(size, start[spared], count[spared]))
    in_bytes, in_words = at[at < len(data)], at[at >= len(data)] - len(data)
    gone = _cover(len(data), in_bytes, np.full(len(in_bytes), least.bytes))
    if len(in_words):
        words = np.append(find_words(data, np.array([0, len(data)]))[0], len(data))
        cut = np.flatnonzero(_cover(len(words) - 1, in_words, np.full(len(in_words), least.words)))
        gone |= _cover(len(data), words[cut], words[cut + 1] - words[cut])
    return gone


def cut_repeats(docs: DataFrame, min_bytes: int = 400, spare_first: bool = False, as_text: bool = False, min_words: int = 0) -> DataFrame:
    """``docs`` with its columns as they are and one more, ``cut``: kept, n_bytes, n_removed, n_spans.

    ``cut.kept`` holds the bytes left of ``text`` in order (a cut may fall
    inside a character), ``n_spans`` the number of separate gaps.  Needs columns
    ``doc_id`` and ``text``.  A null text is empty.  A repeated row is a copy
    like any other.  Should ``cut`` be taken, underscores are added to it.

    With ``spare_first`` one copy of every repeated string stays: the first by a
    hash of its row.  Rows with the same id and text are then one row.

    With ``as_text`` what is kept is a string, without the halves of characters
    that a cut went through.  Decoding it in a function of its own would take a
    second Python worker for each running task.

    With ``min_words`` passages of so many words go as well, however few bytes
    they have.  Only their words need to agree, not the white space between.
    """
    if min_bytes < 2 * WINDOW:
        raise ValueError(f"min_bytes must be at least {2 * WINDOW}")
    if min_words and min_words < 2 * WORD_WINDOW:
        raise ValueError(f"min_words must be 0 or at least {2 * WORD_WINDOW}")
    least = _Least(min_bytes, min_words)
    spans = repeated_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), least,
                           Scratch(docs.sparkSession, "repeats"), spare_first)

    @F.arrow_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            gone = _passages(data, found, least) if found.is_valid else np.zeros(len(data), bool)
            n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            kept = data[~gone].tobytes()
            rows.append((kept.decode("utf-8", "ignore") if as_text else kept, len(data), int(gone.sum()), n_spans))
        kinds = (pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*rows, strict=True) if rows else ([],) * 4
        return pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], ["kept", "n_bytes", "n_removed", "n_spans"])

    row, found, out = spare_name(docs, "row"), spare_name(docs, "spans"), spare_name(docs, "cut")
    text = F.coalesce("text", F.lit(""))
    joined = docs.withColumn(row, F.xxhash64("doc_id", text)).join(spans.toDF(row, found), row, "left")
    return joined.select(*[F.col(quoted(c)) for c in docs.columns], cut(text, F.col(found)).alias(out))
