"""Periodic runs against a search of every stretch in plain Python."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from voltaic.llm.periodic import collapse_texts, describe_runs, periodic_runs


def plain_runs(words, times, least):
    """All (start, length, period): for each period the stretches that can't grow, unless a shorter period fits them too."""
    n, found = len(words), []
    for q in range(1, n // times + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(least, times * q):
                stretch = words[i:i + length]
                if not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                    found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def plain_collapse(words, found):
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed):
    """Texts that repeat parts of themselves, some inside one another."""
    draw = random.Random(seed)
    letters = ["a", "b", "B", "é", "a,"]
    texts = [None, "", " \n\t ", "a", "a " * 500, " ".join("ab" * 40), "x y " * 3, "x y " * 4, "a a a a a", "a a a a a a"]
    for _ in range(150):
        words = [draw.choice(letters[:draw.randrange(1, 6)]) for _ in range(draw.randrange(30))]
        for _ in range(draw.randrange(4)):
            i = draw.randrange(len(words) + 1)
            words[i:i + draw.randrange(1, 6)] *= draw.randrange(1, 9)
        texts.append("".join(w + draw.choice([" ", "  ", "\n", "\x0b"]) for w in words))
    return texts


@pytest.mark.parametrize(("seed", "times", "least"), [(1, 4, 6), (2, 2, 2), (3, 3, 10), (4, 4, 6), (5, 2, 5), (6, 5, 1)])
def test_runs_match_a_plain_search(seed, times, least):
    texts = made_up_texts(seed)
    for text, got in zip(texts, collapse_texts(pa.array(texts), times, least).to_pylist(), strict=True):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        want = plain_runs(words, times, least)
        assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == want, text
        assert got["collapsed"] == plain_collapse(words, want) and got["n_words"] == len(words)


def test_long_texts_and_odd_rows(spark):
    rows = [(1, "very long " * 200_000), (2, None), (2, None), (None, "a b c " * 9), (3, "no run here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", periodic_runs(F.col("text")).alias("x")).select("doc_id", "x.n_words", "x.runs", "x.collapsed").collect()
    assert sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got) == [
        (0, 27, [(0, 27, 3)], "a b c"), (1, 400_000, [(0, 400_000, 2)], "very long"), (2, 0, [], ""), (2, 0, [], ""), (3, 3, [], "no run here")]
    assert docs.limit(0).select(periodic_runs(F.col("text"))).count() == 0


def test_the_strongest_run_is_chosen_exactly(spark):
    # 13/3 beats 4; of the two runs with exactly four periods the first would win.
    text = "p q p q p q p q | a b c a b c a b c a b c a | z y z y z y z y"
    row = describe_runs(spark.createDataFrame([(7, text), (8, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (7, 3, 9, 13, 3, 4333)
    assert tuple(row[1])[:6] == (8, 0, None, None, None, None)
    assert row[1].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
