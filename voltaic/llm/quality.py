"""Quality filter: a few counted rules, and a text classifier trained on labelled documents.

The classifier is a logistic regression over hashed words, word pairs and 6-byte
grams inside words (present or not) and 4-byte grams (their share of the text).
It has two targets, good quality and toxic, and scores texts in Arrow batches.
Few words make a text toxic, so that target uses only the features that clearly
go with it.

Every labelled document counts: three in four train the weights, the fourth sets
the calibration and the probability from which a text counts as toxic.  They are
read in parts; in each round every part takes gradient steps from the common
weights, batch by batch, and the weights of all parts are averaged.  So a task
holds one batch and the weights, however many documents are labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.scratch import Scratch
from voltaic.llm.text_bytes import SMALL_RUN, find_words, flat, lower_ascii, mix, prefix_hash, runs, span_hash

SLOTS = 1 << 18
#: Features in fewer labelled documents than this are left out of training.
LEAST_DOCS = 8
#: The same for telling toxic texts, where rare words count and chance is ruled out by ``TOXIC_SIGN``.
LEAST_TOXIC_DOCS = 4
#: Standard deviations by which the toxic documents of a feature must differ from chance for it to tell toxic texts.
TOXIC_SIGN = 5
#: Step sizes for quality, which many common features tell a little, and toxic, which few rare ones tell clearly.
STEPS = (0.02, 0.3)
#: Labelled documents for each gradient step.
STEP_ROWS = 64
#: Numbers in each piece of an array that tasks add up.
PIECE = 1 << 14
#: Bytes of the grams inside words: enough for the stem that inflected words share.
STEM = 6
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_PAIR, _BYTES = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def _again(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks each entry whose hash occurs earlier in its text."""
    keys = mix(hashes + text.astype(np.uint64) * _PAIR)
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return out


def count_rules(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, markup symbols, lines equal to an earlier one, words in repeated windows."""
    data, offsets = flat(texts)
    starts, ends, text = find_words(data, offsets)
    prefix = prefix_hash(data)
    n = len(texts)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    out = {"n_words": np.bincount(text, minlength=n),
           "word_chars": np.bincount(text, points[ends] - points[starts], n).astype(np.int64),
           "n_symbols": _per_text(SYMBOLS[data], offsets)}

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, offsets)  # where lines begin, and the end
    begin, end = breaks[:-1], breaks[1:] - (data[breaks[1:] - 1] == 10)
    words_before = np.searchsorted(starts, breaks)
    filled = words_before[1:] > words_before[:-1]
    begin, end = begin[filled], end[filled]
    line_text = np.searchsorted(offsets, begin, "right") - 1
    out["n_dup_lines"] = np.bincount(line_text[_again(line_text, span_hash(prefix, begin, end))], minlength=n)

    word = span_hash(prefix, starts, ends)
    covered = np.zeros(len(word) + 1, np.int64)
    if len(word) >= window:
        rows = len(word) - window + 1
        whole = np.zeros(rows, np.uint64)
        for i in range(window):
            whole = whole * _PAIR + word[i:i + rows]
        at = np.flatnonzero(text[:rows] == text[window - 1:])
        keys = mix(whole[at] + text[at].astype(np.uint64) * _PAIR)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + window, -1)
    out["n_repeat_words"] = np.bincount(text[np.cumsum(covered[:-1]) > 0], minlength=n)
    return out


def _distinct(text: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each slot once for each text that has it."""
    pairs = np.sort(text.astype(np.int64) * 3 * SLOTS + slots.astype(np.int64))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
    return pairs // (3 * SLOTS), pairs % (3 * SLOTS)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, slot, value): 1 for each word and word pair of a text, and the shares of its byte grams."""
    data, offsets = flat(texts)
    low = lower_ascii(data)
    starts, ends, text = find_words(data, offsets)
    for _ in range(3):  # punctuation after a word isn't part of it
        ends = ends - ((ends - starts > 1) & PUNCTUATION[low[ends - 1]])
    n, mask = len(texts), np.uint64(SLOTS - 1)
    prefix = prefix_hash(low)
    word = span_hash(prefix, starts, ends)
    inside = text[1:] == text[:-1]
    for of, hashes in ((text, word), (text[1:][inside], mix(word[:-1] * _PAIR + word[1:])[inside])):
        of, slots = _distinct(of, hashes & mask)
        yield of, slots, np.ones(len(of), np.float32)
    size = np.maximum(ends - starts - STEM + 1, 0)
    at = np.arange(size.sum()) + np.repeat(starts - (np.cumsum(size) - size), size)
    of, slots = _distinct(np.repeat(text, size), span_hash(prefix, at, at + STEM) & mask)
    yield of, slots + 2 * SLOTS, np.ones(len(of), np.float32)
    if len(data) >= 4:
        gram = data[:-3].astype(np.uint32) | data[1:-2].astype(np.uint32) << 8 | data[2:-1].astype(np.uint32) << 16 | data[3:].astype(np.uint32) << 24
        size = np.maximum(np.diff(offsets) - 3, 0)
        of = np.repeat(np.arange(n), size)
        at = np.arange(len(of)) + np.repeat(offsets[:-1] - (np.cumsum(size) - size), size)
        slots = (gram[at] * _BYTES >> np.uint64(65 - SLOTS.bit_length())).astype(np.int64) + SLOTS
        yield of, slots, (1 / np.maximum(size, 1)).astype(np.float32)[of]


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """Weights per target and slot, each target's calibration (slope, shift), and the probability from which a text is toxic."""

    weights: np.ndarray
    calibration: np.ndarray
    most_toxic: float = 0.5

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Per target and text, the sum of the weights of its features."""
        margin = np.zeros((len(self.weights), len(texts)))
        for text, slots, values in _features(texts):
            for target, weights in enumerate(self.weights):
                margin[target] += np.bincount(text, weights[slots] * values, len(texts))
        return margin

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Per target and text, the calibrated probability."""
        slope, shift = self.calibration.T
        return _chance(slope[:, None] * self.margins(texts) + shift[:, None])


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text, quality, toxic and held (back from training) of every labelled document, dealt by id and in random order.

    Labels may be as many as documents, so they aren't broadcast; a hash join spares sorting the texts that have none.
    """
    known = labels.where("doc_id is not null and quality is not null and toxic is not null").select(
        "doc_id", *[(F.col(c) > 0).alias(c) for c in ("quality", "toxic")], (F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(4)) == 3).alias("held"))
    joined = docs.select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id")
    return joined.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").drop("doc_id")


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Texts and targets (a row for quality, one for toxic) of a few documents at a time."""
    for batch in batches:
        targets, done = np.array([batch[c].to_numpy(zero_copy_only=False) for c in ("quality", "toxic")], np.float64), 0
        for first in range(0, batch.num_rows, STEP_ROWS):
            for texts in runs(batch["text"].slice(first, STEP_ROWS)):
                yield texts, targets[:, done:done + len(texts)]
                done += len(texts)


def _pieces(numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """An array cut into numbered pieces, for ``_total``."""
    for i, first in enumerate(range(0, len(numbers), PIECE)):
        yield pa.RecordBatch.from_pydict({"piece": pa.array([i], pa.int32()), "numbers": pa.array([numbers[first:first + PIECE].astype(np.float32).tobytes()], pa.binary())})


def _total(pieces: DataFrame) -> np.ndarray:
    """The sum of the arrays of all tasks, added up piece by piece on the executors; empty if there are none."""
    def add(same: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in same["numbers"])
        return pa.table({"piece": same["piece"][:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    rows = pieces.groupBy("piece").applyInArrow(add, "piece int, numbers binary").collect()
    return np.concatenate([np.zeros(0), *(np.frombuffer(r.numbers) for r in sorted(rows, key=lambda r: r.piece))])


def _useful_slots(training: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Slots to tell quality and toxic texts by, and for every slot what brings its mean value, where present, to 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, values, rows = np.zeros(6 * SLOTS), np.zeros(3 * SLOTS), np.zeros(2)
        for texts, (_, toxic) in _steps(batches):
            rows += len(toxic) - toxic.sum(), toxic.sum()
            for text, slots, value in _features(texts):
                np.add.at(values, slots, value.astype(np.float64))
                text, slots = _distinct(text, slots)
                np.add.at(docs, slots + 3 * SLOTS * toxic[text].astype(np.int64), 1.0)
        if rows.any():
            yield from _pieces(np.concatenate([docs, values, rows]))

    total = _total(training.mapInArrow(run, "piece int, numbers binary"))
    if not len(total):
        return (np.zeros(0, np.int64), np.zeros(0, np.int64)), np.ones(3 * SLOTS)
    (clean, toxic, values), rows = total[:-2].reshape(3, -1), total[-2:]
    docs, share = clean + toxic, rows[1] / rows.sum()
    sign = np.abs(toxic - share * docs) > TOXIC_SIGN * np.sqrt(share * (1 - share) * docs)
    useful = np.flatnonzero(docs[:2 * SLOTS] >= LEAST_DOCS), np.flatnonzero(sign & (docs >= LEAST_TOXIC_DOCS))
    return useful, docs / np.maximum(values, 1e-12)


def _learn(training: DataFrame, useful: tuple[np.ndarray, ...], scale: np.ndarray, state: list[np.ndarray]) -> list[np.ndarray]:
    """One round of logistic regression: the mean of what each part makes of the common state, larger parts counting more.

    The state has for each target a row of weights and one of summed squared
    slopes, by which steps shrink (AdaGrad); the last column is the bias.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows = [x.copy() for x in state], 0
        numbers = np.full((len(useful), 3 * SLOTS), -1, np.int32)
        for number, slots in zip(numbers, useful, strict=True):
            number[slots] = np.arange(len(slots))
        for texts, targets in _steps(batches):
            rows += len(texts)
            features = [(text, slots, values * scale[slots]) for text, slots, values in _features(texts)]
            for (weights, squares), number, target, step in zip(own, numbers, targets, STEPS, strict=True):
                known = []
                for text, slots, values in features:
                    at = number[slots]
                    hit = np.flatnonzero(at >= 0)
                    known.append((text[hit], at[hit], values[hit]))
                text, at, values = (np.concatenate(x) for x in zip(*known, strict=True))
                wrong = _chance(np.bincount(text, weights[at] * values, len(texts)) + weights[-1]) - target
                slope = np.bincount(at, wrong[text] * values, len(weights))
                slope[-1] = wrong.sum()
                squares += slope**2
                weights -= step * slope / np.sqrt(squares + 1e-8)
        if rows:
            yield from _pieces(rows * np.append(np.concatenate([x.ravel() for x in own]), 1))

    total = _total(training.mapInArrow(run, "piece int, numbers binary"))
    parts = np.split(total[:-1] / total[-1], np.cumsum([x.size for x in state])[:-1])
    return [part.reshape(x.shape) for part, x in zip(parts, state, strict=True)]


def _margin_counts(held: DataFrame, model: QualityModel) -> list[np.ndarray]:
    """For each target a row of margins to two decimals, one of labels (0 or 1), and one of how many documents have both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, targets in _steps(batches):
            for i, (margin, target) in enumerate(zip(model.margins(texts), targets, strict=True)):
                yield pa.RecordBatch.from_pydict({"target": np.full(len(texts), i, np.int32), "margin": np.clip(margin, -100, 100).round(2) + 0.0, "label": target})

    counts = held.mapInArrow(run, "target int, margin double, label double").groupBy("target", "margin", "label").count().collect()
    return [np.array(sorted((r.margin, r.label, r["count"]) for r in counts if r.target == i), np.float64).reshape(-1, 3).T for i in range(2)]


def _calibrate(margin: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through margins that ``weight`` documents have, by Newton steps on smoothed targets."""
    good, rows = target @ weight, weight.sum()
    aim = np.where(target > 0, (good + 1) / (good + 2), 1 / (rows - good + 2))
    scale = np.sqrt(weight @ (margin - weight @ margin / rows)**2 / rows) or 1.0
    x, at = np.column_stack([margin / scale, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = _chance(x @ at)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (weight * (p - aim)) + 1e-3 * at)
        at = at - step
    return at[0] / scale, at[1]


def _threshold(score: np.ndarray, target: np.ndarray, weight: np.ndarray) -> float:
    """The score that best parts the rows: most of the target's share above it, least of the others'."""
    order = np.argsort(-score)
    score, target, weight = score[order], target[order], weight[order]
    between = np.flatnonzero(score[1:] < score[:-1])
    if not len(between) or target.min() == target.max():
        return 0.0
    above = [np.cumsum(x * weight) / (x * weight).sum() for x in (target, 1 - target)]
    best = between[np.argmax((above[0] - above[1])[between])]
    return float(score[best] + score[best + 1]) / 2


def train_quality(docs: DataFrame, labels: DataFrame, rounds: int = 3) -> QualityModel:
    """Fit both targets on all labelled documents; about every fourth only calibrates.

    ``labels`` has doc_id, quality and toxic (0 or 1); rows with a null are
    left out.  Without labelled rows the model says 1/2 for everything.  Only
    counts of slots and of margins and the averaged weights reach the driver.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    labelled = scratch.save(_labelled(docs, labels), "labelled")
    training, held = labelled.where("not held"), labelled.where("held")
    useful, scale = _useful_slots(training)
    weights, calibration, most_toxic = np.zeros((2, 3 * SLOTS), np.float32), np.zeros((2, 2)), 0.5
    if any(map(len, useful)):
        state = [np.zeros((2, len(slots) + 1)) for slots in useful]
        for _ in range(rounds):
            state = _learn(training, useful, scale, state)
        for row, slots, (fitted, _) in zip(weights, useful, state, strict=True):
            row[slots] = fitted[:-1] * scale[slots]
        counts = _margin_counts(training if held.isEmpty() else held, QualityModel(weights, calibration))
        for i, (slots, (margin, label, rows)) in enumerate(zip(useful, counts, strict=True)):
            if len(slots):
                calibration[i] = slope, shift = _calibrate(margin, label, rows)
                if i == 1:
                    most_toxic = float(_chance(_threshold(slope * margin + shift, label, rows)))
    scratch.drop("labelled")
    return QualityModel(weights, calibration, most_toxic)


def judge(text: Column, model: QualityModel, least_quality: float = 0.5, most_toxic: float | None = None) -> Column:
    """Struct of the rule counts, base_failed, quality, toxic and kept for a text column.

    A text fails the base rules with fewer than 20 words, or with over 30 % of
    its words in repeated 8-word windows.  Others are kept if their probability
    of good quality reaches ``least_quality`` and that of being toxic stays
    below ``most_toxic``, or the model's own limit.  A null text has no words.
    """
    limit = model.most_toxic if most_toxic is None else most_toxic
    fields = [*((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()), ("quality", pa.float64()), ("toxic", pa.float64()), ("kept", pa.bool_())]

    def score(texts: pa.Array) -> pa.Array:
        counts = count_rules(texts)
        failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
        quality, toxic = model.probabilities(texts)
        kept = ~failed & (quality >= least_quality) & (toxic < limit)
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(
            (*(counts[c] for c in COUNTS), failed, quality, toxic, kept), fields, strict=True)], [name for name, _ in fields])

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, quality double, toxic double, kept boolean")
    def run(texts: pa.Array) -> pa.Array:
        parts = [score(part) for part in runs(texts, SMALL_RUN)]
        return pa.concat_arrays(parts) if parts else score(texts)

    return run(text)
