"""Toxicity by nearest examples: exact neighbours, and held-out accuracy on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltaic.llm.toxicity import build_index, rising_curve, toxicity, train_toxicity, unit_vectors


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_neighbours_are_those_of_a_full_comparison(seed):
    draw = np.random.default_rng(seed)
    n, terms, k = 700, 40, 15
    counts = draw.poisson(0.12 * draw.random(terms) * 2, (n, terms))
    text, term = np.nonzero(counts)
    rarity = draw.random(terms) + 0.5
    text, term, share = unit_vectors(text, term, counts[text, term], rarity, n)
    dense = np.zeros((n, terms))
    dense[text, term] = share
    index = build_index(np.arange(terms).astype(np.uint64), rarity, np.arange(n) * 10, np.zeros(n), np.ones(n), text, term, share, k)
    for row in np.unique(text)[:200]:
        at = np.flatnonzero(dense[row])
        near, cosines = index.nearest(at, dense[row][at])
        want = np.round(dense @ dense[row], 6)
        least = max(np.sort(want)[-k], 1e-9)
        assert sorted(index.ids[near]) == (np.flatnonzero(want >= least) * 10).tolist()
        assert np.allclose(cosines, want[index.ids[near] // 10])


def test_the_curve_never_falls():
    votes = np.array([0.1, 0.2, 0.2, 0.3, 0.9, 0.8])
    _, heights = rising_curve(votes, np.array([0, 1, 0, 0, 1, 1.0]), np.ones(6), 0.5)
    assert (np.diff(heights) >= 0).all() and 0 < heights[0] < 0.5 < heights[-1] < 1


def made_up_texts(n, seed):
    """Texts of nonsense words; toxic ones hold words from a list of made-up insults in changing forms."""
    draw = random.Random(seed)
    plain = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(n):
        words, toxic = [draw.choice(plain) for _ in range(draw.randrange(5, 60))], draw.random() < 0.15
        for _ in range(draw.randrange(1, 4) if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(["zwackel", "Zwackels,", "plumpfing!", "plumpfed", "quorb"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_texts(1500, 5)
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 3] + [(None, 1), (1, None), (1, rows[1][2])], "doc_id long, toxic int")
    index = train_toxicity(docs, labels)
    got = {r.doc_id: r.found for r in docs.where("doc_id % 3 = 0").select("doc_id", toxicity(F.col("text"), index).alias("found")).collect()}
    right = {kind: [(got[i].score >= 0.3) == bool(toxic) for i, _, toxic in rows if not i % 3 and toxic == kind] for kind in (0, 1)}
    assert np.mean(right[1]) > 0.9 and np.mean(right[0]) > 0.97
    assert all(0 <= x.score <= 1 for x in got.values())
    worst = max(got.values(), key=lambda x: x.score)
    assert worst.evidence and all(x.doc_id % 3 for x in worst.evidence) and worst.evidence[0].cosine > 0.5


def test_a_smaller_index_still_stands_for_all_rows(spark):
    rows = made_up_texts(1500, 6)
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "doc_id long, text string")
    index = train_toxicity(docs, spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int"), examples=500)
    assert len(index.ids) <= 500 and abs(index.weight.sum() - 1500) < 1


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "zwackel " * 100_000), (3, "ok")], "doc_id long, text string")
    none = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.s for r in docs.select(toxicity(F.col("text"), none)["score"].alias("s")).collect()] == [0.0] * 5
    few = train_toxicity(docs, spark.createDataFrame([(2, 1), (3, 0), (9, 1)], "doc_id long, toxic int"))
    assert all(0 <= r.s <= 1 for r in docs.select(toxicity(F.col("text"), few)["score"].alias("s")).collect())
    assert none.judge(pa.array([], pa.string()))[1] == []
