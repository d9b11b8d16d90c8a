"""Phrase mining against a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from voltaic.llm import collocations
from voltaic.llm.collocations import count_pairs, mine_phrases


def plain_phrases(rows, min_count, max_words, per_lang, cover_pct=80):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = [w for w in re.split(r"[\x20\x09]", piece) if w]
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {(p[i:j]) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and p[i:j] in frequent and 100 * a >= cover_pct * frequent[p[i:j]]}
        best = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(best)[:per_lang], 1)]
    return sorted(out)


def made_up_rows(seed, size=120):
    draw = random.Random(seed)
    words = ["the", "The", "old", "mill", "by", "river", "é", "Éclair", "a\x0bb", "x", "ß"]
    rows = [(None, "en"), ("", None), ("mill", "en"), ("  \t ", "en"), (". , ;", "en"), ("old mill " * 3000, "en")]
    for _ in range(size):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(draw.randrange(60)))
        rows += [(text, draw.choice(["en", "en", "fr", None]))] * draw.choice([1, 1, 2])
    return rows


@pytest.mark.parametrize(("least", "longest", "top", "block"), [(30, 4, 2000, 1 << 22), (5, 4, 40, 300), (2, 3, 7, 2000), (1, 2, 2000, 50)])
def test_phrases_match_a_plain_count(spark, least, longest, top, block):
    rows = made_up_rows(least)
    docs = spark.createDataFrame([(t, l, 1) for t, l in rows], "text string, lang string, a int").repartition(5)
    got = mine_phrases(docs, min_count=least, max_words=longest, per_lang=top, block_bytes=block)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, least, longest, top)


def test_no_frequent_phrase_gives_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([("one two", "en")], "text string, lang string")).count() == 0
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("top", [3, 600, 3000, 2_000_000])
def test_tiles_count_every_pair(top):
    draw = np.random.default_rng(top)
    left, right = (np.minimum(draw.zipf(1.3, 300_000), top) - 1 for _ in range(2))
    codes, counts = count_pairs(left, right)
    want = Counter((left.astype(np.int64) << 32 | right).tolist())
    assert len(codes) == len(want) and dict(zip(codes.tolist(), counts.tolist(), strict=True)) == want


def test_scores_are_exact_beyond_64_bits(spark):
    a = 3 * 10**17 + 1
    row = spark.createDataFrame([(["x", "y"], a, [3 * a - 7, a], [3 * a + 2, a])], "words array<string>, a long, fronts array<long>, backs array<long>")
    cut = row.select(collocations._weakest_cut().alias("cut")).first().cut
    assert (cut.score, cut.k, cut.l, cut.r) == (2000000 * a // (6 * a - 5), 1, 3 * a - 7, 3 * a + 2)

