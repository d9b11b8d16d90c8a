"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and pairs; the model is a folder of sorted arrays that
workers map into memory.  Words are known by the rank of their 64-bit hash, a
pair by the ranks of both.  Counting tasks combine what they see before the
shuffle and send sorted, compressed blocks of numbers instead of a row for each
pair; each reducing task writes one sorted array.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.scratch import Scratch, split_count
from voltaic.llm.text_bytes import find_words, flat, lower_ascii, mix, prefix_hash, runs, span_hash

#: Hash that stands for the end of a text, which is also what precedes its first word.
END = np.uint64(0x5851F42D4C957F2D)
BLOCK = "shard int, numbers binary"
#: Distinct entries a counting task combines in memory before it sends them on.
HELD = 3_000_000


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and their counts, small: differences laid out byte by byte, then zstandard."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T
    sizes = counts.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(np.vstack([steps, sizes])).tobytes())


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What ``pack_counts`` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(16, -1)
    steps, sizes = (np.ascontiguousarray(x.T).view("<u8").ravel() for x in (planes[:8], planes[8:]))
    return np.cumsum(steps, dtype=np.uint64), sizes


class Tally:
    """Adds up counts by key."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = self.merged = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take in more; combines once half of what is held is new."""
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > 2 * self.merged + HELD:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in order with their counts."""
        keys, counts = (np.concatenate(x) for x in zip(*self.parts, strict=True)) if self.parts else (np.zeros(0, np.uint64),) * 2
        if len(self.parts) > 1:
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, counts = keys[first], np.add.reduceat(counts, first)
        self.parts, self.size, self.merged = [(keys, counts)], len(keys), len(keys)
        return keys, counts


def _count(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(numbers, return_counts=True)
    return keys, counts.astype(np.uint64)


def _blocks(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each shard that has keys."""
    order = np.argsort(shard, kind="stable")
    found, first = np.unique(shard[order], return_index=True)
    for number, rows in zip(found, np.split(order, first[1:]), strict=True):
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([pack_counts(keys[rows], counts[rows])], pa.binary())], ["shard", "numbers"])


def _combined(texts: Iterator[pa.RecordBatch], number: Callable[[pa.Array], np.ndarray], shard: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count what ``number`` makes of the texts, and send it by shard."""
    tally = Tally()
    for batch in texts:
        for part in runs(batch["text"]):
            tally.add(*_count(number(part)))
            if tally.merged > HELD:
                keys, counts = tally.total()
                yield from _blocks(keys, counts, shard(keys))
                tally = Tally()
    keys, counts = tally.total()
    if len(keys):
        yield from _blocks(keys, counts, shard(keys))


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The total of each shard from rows sorted by shard."""
    now, tally = None, Tally()
    for batch in batches:
        for shard, numbers in zip(batch["shard"], batch["numbers"], strict=True):
            if shard.as_py() != now:
                if now is not None:
                    yield now, *tally.total()
                now, tally = shard.as_py(), Tally()
            tally.add(*unpack_counts(numbers.as_py()))
    if now is not None:
        yield now, *tally.total()


def _save(uri: str, array: np.ndarray) -> None:
    """Write an array so that it appears under its name only when complete."""
    store, path = fs.FileSystem.from_uri(uri)
    held = io.BytesIO()
    np.save(held, array)
    partial = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(partial) as out:
        out.write(held.getbuffer())
    store.move(partial, path)


def _load(uri: str) -> np.ndarray:
    """Map an array into memory; from storage that cannot be mapped it is read."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with store.open_input_file(path) as file:
        return np.load(io.BytesIO(file.read()))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, each text closed by ``END``, and how many each text has."""
    data, offsets = flat(texts)
    starts, ends, text = find_words(data, offsets)
    size = np.bincount(text, minlength=len(texts)) + 1
    out = np.full(size.sum(), END)
    last = np.zeros(len(out), bool)
    last[np.cumsum(size) - 1] = True
    out[~last] = span_hash(prefix_hash(lower_ascii(data)), starts, ends)
    return out, size


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from how many entries have count 1 to 4."""
    n = np.maximum(np.asarray(n, float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0, [0, 1, 2, 3])


@dataclass
class Model:
    """Where the arrays lie and what all scores share.  ``firsts`` are the ranks at which the vocabulary's shards begin."""

    folder: str
    firsts: np.ndarray
    tokens: int
    pair_shards: list[int] = field(default_factory=list)
    pair_counts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    lower_counts: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def __post_init__(self):
        self._open: dict[str, np.ndarray] = {}

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def array(self, name: str) -> np.ndarray:
        """An array of the model, opened once per process."""
        if name not in self._open:
            self._open[name] = _load(f"{self.folder}/{name}.npy")
        return self._open[name]

    @property
    def words(self) -> int:
        """Distinct words, the end of a text included."""
        return int(self.firsts[-1])

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each hash in the vocabulary; ``words`` if it is unknown."""
        asked, back = np.unique(hashes, return_inverse=True)
        out = np.full(len(asked), self.words)
        bounds = np.searchsorted(asked, _shard_starts(len(self.firsts) - 1))
        for shard, (low, high) in enumerate(zip(bounds, np.append(bounds[1:], len(asked)), strict=True)):
            if low < high and self.firsts[shard] < self.firsts[shard + 1]:
                known = self.array(f"words-{shard}")
                at = np.minimum(np.searchsorted(known, asked[low:high]), len(known) - 1)
                out[low:high] = np.where(known[at] == asked[low:high], self.firsts[shard] + at, self.words)
        return out[back]

    def per_word(self, name: str, ranks: np.ndarray) -> np.ndarray:
        """Numbers kept by rank, 0 for unknown words."""
        out = np.zeros(len(ranks))
        shard = np.searchsorted(self.firsts, ranks, "right") - 1
        for number in np.unique(shard[ranks < self.words]):
            rows = np.flatnonzero((shard == number) & (ranks < self.words))
            out[rows] = self.array(f"{name}-{number}")[ranks[rows] - self.firsts[number]]
        return out

    def lower(self, ranks: np.ndarray) -> np.ndarray:
        """Probability of words by how many different words they follow."""
        *n, total = self.lower_counts
        counts, cut = self.per_word("follows", ranks), _discounts(n)
        if not total:
            return np.full(len(ranks), 1 / (self.words + 1))
        freed = cut[1] * n[0] + cut[2] * n[1] + cut[3] * (self.words - n[0] - n[1])
        return (np.maximum(counts - cut[np.minimum(counts, 3).astype(int)], 0) + freed / (self.words + 1)) / total

    def pair_log10(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """log10 P(after | before) for ranks of words."""
        pairs, back = np.unique(before.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64), return_inverse=True)
        before, after = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        p, cut, shard = self.lower(after), _discounts(self.pair_counts), _pair_shard(before.astype(np.uint64), len(self.firsts) - 1)
        for number in np.intersect1d(np.unique(shard), self.pair_shards):
            rows = np.flatnonzero((shard == number) & (before < self.words))
            heads = self.array(f"heads-{number}")
            at = np.minimum(np.searchsorted(heads[:, 0], before[rows]), len(heads) - 1)
            seen = heads[at, 0] == before[rows]
            rows, at = rows[seen], at[seen]
            total, ones, twos, more = heads[at, 1:].T
            keys = self.array(f"pairs-{number}")
            place = np.minimum(np.searchsorted(keys, pairs[rows]), len(keys) - 1)
            count = np.where(keys[place] == pairs[rows], self.array(f"counts-{number}")[place], 0)
            own = np.maximum(count - cut[np.minimum(count, 3).astype(int)], 0)
            p[rows] = (own + (cut[1] * ones + cut[2] * twos + cut[3] * more) * p[rows]) / total
        return np.log10(p)[back]


def _shard_starts(shards: int) -> np.ndarray:
    return np.arange(shards, dtype=np.uint64) << np.uint64(65 - shards.bit_length())


def _pair_shard(before: np.ndarray, shards: int) -> np.ndarray:
    return (mix(before + np.uint64(1)) % np.uint64(shards)).astype(np.int64)


def _reduce(blocks: DataFrame, shards: int, write: Callable, schema: str) -> DataFrame:
    return blocks.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(write, schema)


def train(texts: DataFrame, scratch: Scratch) -> Model:
    """Learn from column ``text`` of every row.  The driver gets a few numbers for each shard."""
    shards = 1 << max(5, (split_count(texts.sparkSession) - 1).bit_length())
    folder = scratch.path("model")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    texts = texts.select("text")
    top = np.uint64(65 - shards.bit_length())

    def count_words(batches):
        return _combined(batches, lambda part: _word_hashes(part)[0], lambda keys: keys >> top)

    def write_words(batches):
        for shard, keys, counts in _by_shard(batches):
            _save(f"{folder}/words-{shard}.npy", keys)
            _save(f"{folder}/uses-{shard}.npy", counts)
            yield pa.RecordBatch.from_pylist([{"shard": shard, "n": len(keys), "tokens": int(counts.sum())}])

    sizes, tokens = np.zeros(shards, np.int64), 0
    for shard, n, total in _reduce(texts.mapInArrow(count_words, BLOCK), shards, write_words, "shard long, n long, tokens long").collect():
        sizes[shard], tokens = n, tokens + total
    firsts = np.append(0, np.cumsum(sizes))
    words = Model(folder, firsts, tokens)

    def number_pairs(part: pa.Array) -> np.ndarray:
        hashes, _ = _word_hashes(part)
        ranks = words.ranks(np.append(END, hashes)).astype(np.uint64)
        return ranks[:-1] << np.uint64(32) | ranks[1:]

    def count_pairs(batches):
        return _combined(batches, number_pairs, lambda keys: _pair_shard(keys >> np.uint64(32), shards))

    def write_pairs(batches):
        for shard, keys, counts in _by_shard(batches):
            before, after = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
            first = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
            heads = [before[first], *(np.add.reduceat(x.astype(np.float64), first) for x in (counts, counts == 1, counts == 2, counts > 2))]
            _save(f"{folder}/pairs-{shard}.npy", keys)
            _save(f"{folder}/counts-{shard}.npy", counts.astype(np.float32))
            _save(f"{folder}/heads-{shard}.npy", np.asfortranarray(np.column_stack(heads).astype(np.float64)))
            having = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
            follows = _count(after)
            for block in _blocks(*follows, np.searchsorted(firsts, follows[0].astype(np.int64), "right") - 1):
                yield block.append_column("pairs_of", pa.array([shard], pa.int32())).append_column("having", pa.array([having], pa.list_(pa.int64())))

    pairs = scratch.save(_reduce(texts.mapInArrow(count_pairs, BLOCK), shards, write_pairs, BLOCK + ", pairs_of int, having array<long>"), "follows")
    having = pairs.groupBy("pairs_of").agg(F.first("having").alias("having")).collect()

    def write_follows(batches):
        for shard, keys, counts in _by_shard(batches):
            dense = np.zeros(sizes[shard], np.float64)
            dense[keys.astype(np.int64) - firsts[shard]] = counts
            _save(f"{folder}/follows-{shard}.npy", dense)
            yield pa.RecordBatch.from_pylist([{"having": [*(int((counts == n).sum()) for n in (1, 2, 3, 4)), int(counts.sum())]}])

    lower = _reduce(pairs.select("shard", "numbers"), shards, write_follows, "having array<long>").collect()
    return Model(folder, firsts, tokens, sorted(x["pairs_of"] for x in having),
                 np.sum([x["having"] for x in having] or [np.zeros(4)], axis=0), np.sum([x["having"] for x in lower] or [np.zeros(5)], axis=0))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` with n_tokens, n_known, base_score and score (both log10) of ``text``.

    ``base_score`` is that of single words with half a count added to each.
    """
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in runs(batch["text"]):
                hashes, size = _word_hashes(part)
                ranks, first = model.ranks(hashes), np.cumsum(size) - size
                before = np.append(0, ranks[:-1])
                before[first] = model.ranks(np.array([END]))[0]
                uses = model.per_word("uses", ranks)
                base = np.log10((uses + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
                sums = [np.add.reduceat(x, first) for x in ((uses > 0).astype(np.int64), base, model.pair_log10(before, ranks))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(part)), pa.array(size), *map(pa.array, sums)], names)
                done += len(part)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def score_held_out(docs: DataFrame, folds: int = 5, held_out: int = 1) -> DataFrame:
    """Score every document with a model of those outside one fold.

    The fold of a row is the CRC-32 of its ``doc_id`` as text, modulo
    ``folds`` (a null id counts as empty text).  A null text has just its end.
    Adds ``held_out`` and ``train_tokens``.  Columns other than ``doc_id`` and
    ``text`` are ignored.  With nothing to learn from, all words are equally likely.
    """
    def held(doc_id: str):
        return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == held_out

    model = train(docs.where(~held("doc_id")), Scratch(docs.sparkSession, "language-model"))
    return score(docs, model).select("doc_id", held("doc_id").alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
