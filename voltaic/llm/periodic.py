"""Find stretches of a text that repeat one group of words over and over, and collapse them.

A run of period q is a stretch whose words q apart are equal.  Its suffixes at i
and i + q then begin alike.  So all suffixes of a text are sorted, and classes of
suffixes are united by falling length of what neighbours in that order share, as
Kruskal's algorithm unites trees.  A class is an ordered set of places.  Two
places that become neighbours in their set, and whose suffixes share enough of
their distance, seed a run: the distance is its shortest period, the end of the
shared words its end, and the first of its seeds its start.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.text_bytes import find_words, flat, runs


def _sort_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places in the order of their suffixes, and their ranks by the first 1, 2, 4, ... words; -1 past the end.

    A suffix ends with its text.  Places alike so far share a rank, and are
    ranked anew by the rank of what follows; others are settled.
    """
    n = len(words)
    ranks, levels, width = np.zeros(n + 1, np.int64), [], 1
    ranks[n], alive = -1, np.arange(n)
    keys = text * (int(words.max(initial=0)) + 1) + words
    while len(alive):
        order = np.argsort(keys, kind="stable")
        alive, keys, old = alive[order], keys[order], ranks[alive[order]]
        first, group = (np.flatnonzero(np.append(True, x[1:] != x[:-1])) for x in (keys, old))
        sizes = np.diff(np.append(first, len(keys)))
        begins = group[np.searchsorted(group, first, "right") - 1]
        ranks[alive] = np.repeat(old[first] + first - begins, sizes)
        levels.append(ranks.astype(np.int32 if n < 2**31 else np.int64))
        alive = alive[np.repeat(sizes > 1, sizes)]
        after = np.minimum(alive + width, n)
        same_text = (after < n) & (text[np.minimum(after, n - 1)] == text[alive])
        keys, width = ranks[alive] * (n + 1) + np.where(same_text, ranks[after] + 1, 0), width * 2
    places = np.empty(n, np.int64)
    places[ranks[:n]] = np.arange(n)
    return places, levels


def _shared_words(one: np.ndarray, other: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many words the suffixes at two places have in common."""
    one, other, shared = one.copy(), other.copy(), np.zeros(len(one), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = np.where(levels[level][one] == levels[level][other], 1 << level, 0)
        one, other, shared = one + same, other + same, shared + same
    return shared


def _seed_runs(one: list[int], other: list[int], shared: list[int], times: int) -> dict[tuple[int, int], int]:
    """Start by (end, period) of every run that repeats at least ``times`` times; pairs come by falling ``shared``.

    Sets hold places as negative numbers, as earlier places tend to come later.
    """
    sets = {-place: [-place] for place in {*one, *other}}
    found: dict[tuple[int, int], int] = {}
    for a, b, common in zip(one, other, shared, strict=True):
        many, few = sets[-a], sets[-b]
        if len(many) < len(few):
            many, few = few, many
        at = [bisect_left(many, x) for x in few]
        for i, (x, here) in enumerate(zip(few, at, strict=True)):
            sets[x] = many
            near = []
            if here and (not i or at[i - 1] != here):
                near.append((many[here - 1], x))
            if here < len(many) and (i + 1 == len(few) or at[i + 1] != here):
                near.append((x, many[here]))
            for later, earlier in near:
                period = earlier - later
                if (times - 1) * period <= common:
                    key = common - later, period
                    found[key] = min(found.get(key, -earlier), -earlier)
        for x, here in zip(reversed(few), reversed(at), strict=True):
            many.insert(here, x)
    return found


def find_runs(words: np.ndarray, text: np.ndarray, times: int = 4, min_words: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs within texts, by start, then period.

    ``words`` are numbers, equal for equal words; ``text`` is the rising number
    of the text each belongs to.  A run is at least ``min_words`` long and has
    ``times`` whole periods.
    """
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    places, levels = _sort_suffixes(words, text)
    least = min(max(min_words - q, (times - 1) * q) for q in range(1, min_words + 1))
    level = min(least.bit_length(), len(levels)) - 1
    alike = np.flatnonzero(levels[level][places[1:]] == levels[level][places[:-1]])
    one, other = places[alike], places[alike + 1]
    shared = _shared_words(one, other, levels)
    order = np.argsort(-shared, kind="stable")
    order = order[shared[order] >= least]
    found = _seed_runs(one[order].tolist(), other[order].tolist(), shared[order].tolist(), times)
    rows = np.array(sorted((start, period, end - start) for (end, period), start in found.items() if end - start >= min_words), np.int64).reshape(-1, 3)
    return rows[:, 0], rows[:, 2], rows[:, 1]


def _join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """The given words of each of ``n`` texts, joined by one space."""
    sizes = ends - starts + 1
    after = np.cumsum(sizes)
    at = np.arange(after[-1] if len(after) else 0) + np.repeat(starts - (after - sizes), sizes)
    out = data[np.minimum(at, len(data) - 1)]
    out[after - 1] = 32
    last = np.searchsorted(text, np.arange(n), "right")
    last_byte = np.append(0, after)[last]
    first_byte = np.append(0, last_byte[:-1])
    joined = out.tobytes()
    return pa.array([joined[a:max(a, b - 1)].decode() for a, b in zip(first_byte.tolist(), last_byte.tolist(), strict=True)], pa.string())


def collapse_texts(texts: pa.Array, times: int, min_words: int) -> pa.StructArray:
    """Per text: its words, its runs, and the text with each run cut to its first period."""
    data, offsets = flat(texts)
    starts, ends, text = find_words(data, offsets)
    ink = np.append(0, np.cumsum(ends - starts))
    letters = np.repeat(starts - ink[:-1], ends - starts) + np.arange(ink[-1])
    numbers = (pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ink), pa.py_buffer(data[letters])])
               .dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64))
    start, length, period = find_runs(numbers, text, times, min_words)
    gone = np.zeros(len(starts) + 1, np.int64)
    np.add.at(gone, start + period, 1)
    np.add.at(gone, start + length, -1)
    kept = np.cumsum(gone[:-1]) == 0
    first_word = np.searchsorted(text, np.arange(len(texts)))
    of = text[start]
    rows = pa.StructArray.from_arrays([pa.array(start - first_word[of]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    bounds = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(np.bincount(text, minlength=len(texts))), pa.ListArray.from_arrays(pa.array(bounds), rows),
                                       _join_words(data, starts[kept], ends[kept], text[kept], len(texts))], ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column, times: int = 4, min_words: int = 6) -> Column:
    """Struct of n_words, runs (start, length, period) and collapsed for a text column.

    Words are parted by ASCII white space and numbered from 0.  A run is a
    longest possible stretch of at least ``min_words`` words whose words
    ``period`` apart are equal, for the shortest such period, and that holds
    ``times`` periods or more.  Runs are listed by start, then period.
    ``collapsed`` has the words that no run holds after its first period, joined
    by one space.  A null or empty text has no words and no runs.
    """
    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def run(texts: pa.Array) -> pa.Array:
        parts = [collapse_texts(part, times, min_words) for part in runs(texts)]
        return pa.concat_arrays(parts) if parts else collapse_texts(texts, times, min_words)

    return run(text)


def strongest_run(found: Column) -> Column:
    """The run with the most periods, exactly compared; the first of equals; null if there is none."""
    return F.aggregate(found, F.get(found, 0), lambda best, x: F.when(x.length * best.period > best.length * x.period, x).otherwise(best))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the number of runs, the strongest one, and digests of all runs and of the collapsed text.

    ``runs_sha256`` is over ``start,length,period`` and a line feed for each run.
    Repeated rows and null ids are rows like any other.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda x: F.concat_ws(",", x.start, x.length, x.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (found.withColumn("best", strongest_run(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
