"""Toxicity of a text by the votes of its nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over the words and word
beginnings that mostly toxic examples have.  An inverted index lists, for
each term, the examples that have it.  Examples are dealt into blocks, and each
term knows its greatest weight in every block; blocks that can't hold a nearer
example than those found are skipped, so the neighbours are exact.  Near examples
vote with more weight, and votes become probabilities by a rising curve fitted
to examples that took no part in choosing the terms.

The index is fitted on at most ``examples`` labelled documents, so its size is
bounded and every task gets a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.scratch import Scratch
from voltaic.llm.text_bytes import find_words, flat, lower_ascii, mix, prefix_hash, runs, span_hash

#: Lengths in bytes of the beginnings of words that count as terms; inflected and compound forms share them.
STEMS = (4, 5, 6, 7)
#: Examples in a block of the index.
BLOCK = 64
#: Standard deviations by which a term's toxic examples must exceed chance; they must also lie over halfway from the overall share to all.
SIGN = 5
#: Distance at which a neighbour's vote counts half as much as an equal text's.
HALF = 0.2

_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()"))
_STEM_MARK = 0xA24BAED4963EE407


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and word beginning; case (A-Z) and punctuation around a word don't count."""
    data, offsets = flat(texts)
    low = lower_ascii(data)
    starts, ends, text = find_words(data, offsets)
    for _ in range(3):
        ends = ends - ((ends - starts > 1) & _PUNCTUATION[low[ends - 1]])
        starts = starts + ((ends - starts > 1) & _PUNCTUATION[low[starts]])
    prefix = prefix_hash(low)
    of, terms = [text], [span_hash(prefix, starts, ends)]
    for size in STEMS:
        long = np.flatnonzero(ends - starts > size)
        of.append(text[long])
        terms.append(mix(span_hash(prefix, starts[long], starts[long] + size) ^ np.uint64(_STEM_MARK)))
    return np.concatenate(of), np.concatenate(terms)


def _count(text: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences, by text, then term."""
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (terms[1:] != terms[:-1]))) if len(text) else np.zeros(0, np.int64)
    return text[first], terms[first], np.diff(np.append(first, len(text)))


@dataclass
class ToxicityIndex:
    """Labelled examples by term; ``ids``, ``toxic`` and ``weight`` (labelled rows it stands for) describe each example."""

    terms: np.ndarray                  # hashes, rising
    rarity: np.ndarray                 # inverse document frequency of each term
    ids: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray
    example: np.ndarray                # postings by term, then example
    share: np.ndarray                  # weight of the term in that example's unit vector
    starts: np.ndarray                 # first posting of each term and block
    highest: np.ndarray                # greatest share of each term in each block
    k: int = 25
    unknown: float = 0.0               # score of a text without any of the terms
    curve: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))
    known: dict[bytes, tuple] = field(default_factory=dict)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term number and share of the unit vectors of texts that have any of the terms."""
        text, hashes = text_terms(texts)
        at = np.minimum(np.searchsorted(self.terms, hashes), max(len(self.terms) - 1, 0))
        hit = np.flatnonzero(self.terms[at] == hashes) if len(self.terms) else np.zeros(0, np.int64)
        return unit_vectors(*_count(text[hit], at[hit]), self.rarity, len(texts))

    def nearest(self, terms: np.ndarray, shares: np.ndarray, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples and all that are as near as the last of them, with their cosines, nearest first."""
        bound = shares @ self.highest[terms]
        cosines, found, least = np.zeros(BLOCK), [], 0.0
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or bound[block] < least - 1e-6:
                break
            cosines[:] = 0
            for term, share in zip(terms, shares, strict=True):
                part = slice(self.starts[term, block], self.starts[term, block + 1])
                cosines[self.example[part] - block * BLOCK] += share * self.share[part]
            if 0 <= leave_out - block * BLOCK < BLOCK:
                cosines[leave_out - block * BLOCK] = 0
            inside = np.flatnonzero(cosines > max(least - 1e-6, 0))
            found += zip(np.round(cosines[inside], 6), inside + block * BLOCK, strict=True)
            if len(found) > self.k:
                found.sort(key=lambda x: (-x[0], x[1]))
                least = found[self.k - 1][0]
                found = [x for x in found if x[0] >= least]
        found.sort(key=lambda x: (-x[0], x[1]))
        return np.array([x[1] for x in found], np.int64), np.array([x[0] for x in found])

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic votes; an example counts for the rows it stands for and for its nearness."""
        weight = self.weight[near] * HALF / (HALF + 1 - cosines)
        return float(weight @ self.toxic[near] / weight.sum()) if len(near) else 0.0

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Probability of being toxic, and up to ``k`` neighbours, for each text."""
        scores, evidence = np.full(len(texts), self.unknown), [[] for _ in range(len(texts))]
        text, terms, shares = self.vectors(texts)
        bounds = np.append(np.flatnonzero(np.diff(text, prepend=-1)), len(text))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            key = terms[a:b].tobytes() + shares[a:b].tobytes()
            if key not in self.known:
                if len(self.known) > 20_000:
                    self.known.clear()
                near, cosines = self.nearest(terms[a:b], shares[a:b])
                score = float(np.interp(self.vote(near, cosines), *self.curve)) if len(near) else self.unknown
                self.known[key] = score, [{"doc_id": int(self.ids[x]), "toxic": bool(self.toxic[x]), "cosine": float(y)}
                                          for x, y in zip(near[:self.k], cosines, strict=False)]
            scores[text[a]], evidence[text[a]] = self.known[key]
        return scores, evidence


def unit_vectors(text: np.ndarray, terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF weights (1 + ln count) * rarity, scaled so that each text's vector has length 1."""
    weights = (1 + np.log(counts)) * rarity[terms]
    return text, terms, weights / np.sqrt(np.bincount(text, weights**2, n))[text]


def build_index(terms: np.ndarray, rarity: np.ndarray, ids: np.ndarray, toxic: np.ndarray, weight: np.ndarray,
                text: np.ndarray, term: np.ndarray, share: np.ndarray, k: int) -> ToxicityIndex:
    """Index of examples given as unit vectors; examples with the same strongest term share blocks."""
    strongest = np.full(len(ids), len(terms))
    order = np.argsort(share, kind="stable")
    strongest[text[order]] = term[order]
    place = np.empty(len(ids), np.int64)
    place[np.lexsort((ids, strongest))] = np.arange(len(ids))
    back = np.argsort(place)
    order = np.lexsort((place[text], term))
    example, term, share = place[text][order], term[order], share[order]
    blocks = -(-len(ids) // BLOCK)
    cell = term * blocks + example // BLOCK
    highest = np.zeros(len(terms) * blocks)
    np.maximum.at(highest, cell, share)
    starts = np.searchsorted(cell, np.arange(len(terms))[:, None] * blocks + np.arange(blocks + 1))
    return ToxicityIndex(terms, rarity, ids[back], toxic[back], weight[back], example, share, starts, highest.reshape(len(terms), blocks), k)


def rising_curve(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve that best fits the share of toxic rows by vote (pool adjacent violators).

    Each step also counts one row with the overall ``share``, so none is quite certain.
    """
    steps: list[list[float]] = []
    order = np.argsort(votes, kind="stable")
    for vote, bad, rows in zip(votes[order], toxic[order], weight[order], strict=True):
        steps.append([vote * rows, bad * rows, rows])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            steps[-2:] = [[a + b for a, b in zip(*steps[-2:], strict=True)]]
    return np.array([v / n for v, _, n in steps]), np.array([(t + share) / (n + 1) for _, t, n in steps])


def _choose(labels: DataFrame, examples: int) -> DataFrame:
    """(doc_id, toxic, weight, held) of at most ``examples`` labelled documents, as many toxic ones as others where there are enough.

    Of too many, those with the smallest hash of their id stay.  Every fifth is held back from the choice of terms.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic")).dropDuplicates(["doc_id"])
    sizes, chosen, left = sorted((n, toxic) for toxic, n in known.groupBy("toxic").count().collect()), None, examples
    for i, (size, toxic) in enumerate(sizes):
        taken = min(size, left // (len(sizes) - i))
        left -= taken
        rows = (known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(taken)
                .withColumn("weight", F.lit(size / max(taken, 1))))
        chosen = rows if chosen is None else chosen.union(rows)
    chosen = chosen if chosen is not None else known.limit(0).withColumn("weight", F.lit(0.0))
    return chosen.withColumn("held", F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(5)) == 0)


def _example_terms(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The terms of every example with their counts, one row each; an example without words has a row without a term."""
    columns = ["doc_id", "toxic", "weight", "held"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in runs(batch["text"]):
                text, terms, counts = _count(*text_terms(texts))
                empty = np.setdiff1d(np.arange(len(texts)), text)
                rows = batch.slice(done, len(texts)).select(columns).take(pa.array(np.append(text, empty)))
                none = pa.nulls(len(empty), pa.int64())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.concat_arrays([pa.array(terms.view(np.int64)), none]),
                                                  pa.array(np.append(counts, np.zeros(len(empty), np.int64)))], [*columns, "term", "count"])
                done += len(texts)

    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *columns)
            .mapInArrow(run, "doc_id long, toxic boolean, weight double, held boolean, term long, count long"))


def train_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 20_000, most_terms: int = 4096, k: int = 25) -> ToxicityIndex:
    """Index of at most ``examples`` labelled documents over at most ``most_terms`` terms, those that tell toxic texts best.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null are left out, of
    repeated ids one row counts.  Without labelled documents every text scores 0.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    rows = scratch.save(_example_terms(docs, _choose(labels, examples)), "terms")
    people = {r.doc_id: r for r in rows.select("doc_id", "toxic", "weight", "held").distinct().toLocalIterator()}
    ids = np.array(sorted(people), np.int64)
    toxic, weight, held = (np.array([people[i][c] for i in ids.tolist()], kind) for c, kind in (("toxic", float), ("weight", float), ("held", bool)))
    seen = ~held if (~held).any() else held | True
    share = toxic[seen].mean() if len(ids) else 0.0
    judged = rows if seen.all() else rows.where("not held")
    sign = (F.col("toxic_docs") - float(share) * F.col("docs")) / F.sqrt(F.col("docs") * float(share * (1 - share)) + 1e-9)
    telling = (F.col("docs") >= 4) & (sign > SIGN) & (F.col("toxic_docs") > (1 + float(share)) / 2 * F.col("docs"))
    best = (judged.where("term is not null").groupBy("term").agg(F.count("*").alias("docs"), F.count_if("toxic").alias("toxic_docs"))
            .where(telling).orderBy(F.desc(sign), "term").limit(most_terms).collect())
    best.sort(key=lambda r: r.term % 2**64)
    terms = np.array([r.term for r in best], np.int64).view(np.uint64)
    rarity = np.log(1 + seen.sum() / np.array([r.docs for r in best], float))
    chosen = docs.sparkSession.createDataFrame([(int(t),) for t in terms.view(np.int64)], "term long")
    used = rows.join(F.broadcast(chosen), "term").select("doc_id", "term", "count").toPandas()
    scratch.drop("terms")
    text = np.searchsorted(ids, used["doc_id"].to_numpy(np.int64))
    term = np.searchsorted(terms, used["term"].to_numpy(np.int64).view(np.uint64))
    order = np.lexsort((term, text))
    vectors = unit_vectors(text[order], term[order], used["count"].to_numpy(float)[order], rarity, len(ids))
    index = build_index(terms, rarity, ids, toxic, weight, *vectors, k)

    text, term, shares = vectors
    bare = np.setdiff1d(np.arange(len(ids)), text)
    rows_bare = weight[bare].sum()
    overall = float(weight @ toxic / weight.sum()) if len(ids) else 0.0
    index.unknown = float((weight[bare] @ toxic[bare] + overall) / (rows_bare + 1))
    tested = np.unique(text[held[text]] if held[text].any() else text)
    place = np.empty(len(ids), np.int64)
    place[np.searchsorted(ids, index.ids)] = np.arange(len(ids))
    votes = []
    for i in tested:
        own = slice(np.searchsorted(text, i), np.searchsorted(text, i, "right"))
        votes.append(index.vote(*index.nearest(term[own], shares[own], leave_out=place[i])))
    if votes:
        index.curve = rising_curve(np.array(votes), toxic[tested], weight[tested], overall)
    return index


def toxicity(text: Column, index: ToxicityIndex) -> Column:
    """Struct of score (0 to 1) and evidence (doc_id, toxic, cosine of the nearest examples) for a text column.

    A text without any term of the index, a null or an empty one included,
    scores as examples without them do and has no evidence.
    """
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.bool_()), ("cosine", pa.float64())]))

    @F.arrow_udf("score double, evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>")
    def run(texts: pa.Array) -> pa.Array:
        scores, near = [np.zeros(0)], []
        for part in runs(texts):
            found = index.judge(part)
            scores.append(found[0])
            near += found[1]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(near, evidence)], ["score", "evidence"])

    return run(text)
