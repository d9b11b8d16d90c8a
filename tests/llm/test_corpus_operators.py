"""The corpus operators against brute force, round trips and hand-made cases.

All texts here are made up for the tests, control strings and odd rows included.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from voltaic.llm import (chat, components, decontaminate, edit_counts, html_text, kneser_ney, packing, quality, repeats, scratch, simhash,
                         text_bytes, token_files, tokens)

DOCS = "doc_id long, text string, cell string, `Cut` int, row string"


def made(spark, texts):
    """Documents with odd extra columns."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], DOCS)


def prose(seed, words, vocabulary=400):
    """Made-up words."""
    draw = random.Random(seed)
    known = ["".join(draw.choice("aeioulnrstéü") for _ in range(draw.randint(1, 9))) for _ in range(vocabulary)]
    return " ".join(draw.choice(known) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(words))


ODD = [None, "", " \n\t ", "One", "one", "One", prose(1, 300), prose(1, 300), prose(2, 4000), "日本語 テキスト 🙂 <|endoftext|> x", "a" * 3000, "İstanbul 'S we'll 12 1²"]


@pytest.fixture(scope="module")
def library():
    return tokens.encoder(tokens.default_path()).library


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_token_ids_are_those_of_the_library(library):
    found = list(tokens.encoder(tokens.default_path()).encode(pa.array(ODD, pa.string())))
    assert [x.tolist() for x in found] == [ids_of(library, t) for t in ODD]


def test_token_files_round_trip(spark, library, tmp_folder):
    files = token_files.write_token_files(made(spark, ODD), f"file://{tmp_folder}/ids", tokens.default_path(), 1).collect()
    expected = {i: [*ids_of(library, t), 1] for i, t in enumerate(ODD)}
    read = [(i, x.tolist()) for f in sorted(files, key=lambda f: f.first_doc) for i, x in token_files.read_documents(f.path)]
    assert read == sorted(expected.items())
    one = next(f for f in files if f.first_doc <= 6 < f.first_doc + f.n_docs)
    assert [(i, x.tolist()) for i, x in token_files.read_documents(one.path, [6])] == [(6, expected[6])]


def test_token_lengths(spark, library):
    rows = token_files.token_lengths(made(spark, ODD), tokens.default_path(), 1).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = np.array([*ids_of(library, text), 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_lengths(made(spark, []), tokens.default_path(), 1).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(spark):
    base = prose(3, 900).split(" ")
    texts = ODD + [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 800, 40)] + [prose(s, 60) for s in range(40)]
    bits = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (bits[i] ^ bits[j]).bit_count() <= 2) for i in range(len(texts))]
    rows = simhash.near_duplicate_groups(made(spark, texts)).orderBy("doc_id").collect()
    assert [r.bits % 2**64 for r in rows] == bits
    assert [r.component_id for r in rows] == group


def test_close_pairs_miss_none(spark):
    draw = random.Random(5)
    values = {draw.getrandbits(64) for _ in range(60)}
    values |= {v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in list(values) for _ in range(6)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    for distance in (1, 2, 3):
        rows = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "bits long"), distance).distinct().collect()
        assert {(r.one, r.other) for r in rows} == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}


def test_cells_of_fingerprints_are_not_broadcast(spark):
    pairs = simhash.close_pairs(spark.range(100).withColumnRenamed("id", "bits"), 2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5), (None, 3)], "one long, other long")
    found = {r.node: r.component for r in components.connected_components(links, scratch.Scratch(spark, "test")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100: 90} or found == {i: 0 for i in range(41)} | {100: 90, 90: 90}


def test_stages_with_repeated_rows_and_null_ids(spark, tmp_folder):
    item, texts = prose(70, 40), [prose(s, 200) for s in range(60, 66)]
    leaked = texts[5] + " " + item
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (3, texts[4]), (3, leaked), (None, leaked + " x")]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    one = corpus_pipeline.near_duplicates(spark, docs, tmp_folder)
    expected = [(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3]), (3, texts[4])]
    assert one.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in one.collect() if item not in r.text and r.doc_id) == sorted(x for x in expected if x[0])
    assert sorted(r.text for r in one.collect() if item not in r.text) == sorted(t for _, t in expected)
    whole = corpus_pipeline.repeated_text(spark, one.where(~F.col("text").contains(item)), tmp_folder)
    assert sorted(r.text for r in whole.collect()) == sorted(t for _, t in expected)
    clean = corpus_pipeline.decontamination(spark, docs, tmp_folder)
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in rows if item not in t)


def covered(texts, size):
    """Byte by byte: the places covered by a string that also starts elsewhere."""
    raw, seen = [(t or "").encode() for t in texts], {}
    for i, t in enumerate(raw):
        for at in range(len(t) - size + 1):
            seen.setdefault(t[at:at + size], []).append((i, at))
    gone = [bytearray(len(t)) for t in raw]
    for places in seen.values():
        for i, at in places if len(places) > 1 else ():
            gone[i][at:at + size] = b"\1" * size
    return raw, gone


def test_repeats_against_brute_force(spark):
    shared, draw = prose(7, 120), random.Random(9)
    texts = ODD + [prose(20, 80) + shared[a:a + n] + prose(s, 50) for s, (a, n) in enumerate([(0, 400), (0, 399), (3, 401), (10, 560), (150, 450), (0, 700), (1, 410)])]
    near = prose(11, 500)
    texts += [near[:at] + "#" + near[at + 1:] for at in draw.sample(range(len(near)), 8)]
    raw, gone = covered(texts, 400)
    rows = repeats.cut_repeats(made(spark, texts), 400).orderBy("doc_id").collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "cell", "Cut", "row", "cut_"}
    for row, data, mask in zip(rows, raw, gone, strict=True):
        kept = bytes(b for b, out in zip(data, mask, strict=True) if not out)
        spans = len([1 for part in bytes(mask).split(b"\0") if part])
        assert (row.cut_.kept, row.cut_.n_bytes, row.cut_.n_removed, row.cut_.n_spans) == (kept, len(data), sum(mask), spans)


def plain_counts(text):
    words = (text or "").encode().split()
    lines, seen, dup = (text or "").encode().split(b"\n"), set(), 0
    for line in lines:
        dup += bool(line.split()) and line in seen
        seen.add(line)
    windows, marked = {}, set()
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in windows.values():
        marked |= {i + j for i in places for j in range(8)} if len(places) > 1 else set()
    return len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), dup, len(marked)


def test_one_copy_of_a_repeated_passage_stays(spark):
    passage, other = prose(71, 90), prose(72, 200)
    texts = [prose(80 + i, 50) + " " + passage + " " + prose(90 + i, 50) for i in range(5)] + [other, "x " + other, None, prose(73, 5)]
    whole = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, cut string, `a.b` int")
    left = {r.doc_id: r.text for r in corpus_pipeline.repeated_text(spark, whole, "").collect()}
    assert sum(passage in t for t in left.values()) == 1 and sum(other in t for t in left.values()) == 1
    # Texts may agree in a few letters beside the passage, too.
    assert all(prose(80 + i, 50)[:-9] in left[i] and prose(90 + i, 50)[9:] in left[i] for i in range(5)) and left[7] == "" and left[8] == texts[8]


def test_passages_of_fifty_words_are_cut_though_short_in_bytes(spark):
    draw = random.Random(75)
    words = [["".join(draw.choice("aeioulnrst") for _ in range(3)) for _ in range(n)] for n in (56, 49)]
    passage, shorter = map(" ".join, words)
    texts = [f"{prose(100 + i, 60)} start{i} {p} end{i} {prose(110 + i, 60)}" for i, p in enumerate([passage, passage, "\n".join(words[0]), shorter, shorter])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.repeated_text(spark, docs, "").collect()}
    cut = [t.replace(" ".join(words[0]) + " ", "").replace("\n".join(words[0]) + " ", "") for t in texts]
    assert len(passage) < 400 and sorted(left[i] == texts[i] for i in range(3)) == [False, False, True]
    assert all(left[i] in (texts[i], cut[i]) for i in range(3)) and [left[3], left[4]] == texts[3:]


def brute_words(texts, size):
    """Words outside all strings of ``size`` words that also start elsewhere."""
    split, seen = [t.split() for t in texts], {}
    for i, words in enumerate(split):
        for at in range(len(words) - size + 1):
            seen.setdefault(tuple(words[at:at + size]), []).append((i, at))
    gone = {(i, at + k) for places in seen.values() if len(places) > 1 for i, at in places for k in range(size)}
    return [[w for k, w in enumerate(words) if (i, k) not in gone] for i, words in enumerate(split)]


def test_repeated_words_against_brute_force(spark):
    shared, draw = prose(7, 300, 40).split(), random.Random(10)
    texts = [" ".join([*prose(120 + i, 30).split(), *shared[a:a + n], *prose(140 + i, 30).split()])
             for i, (a, n) in enumerate((draw.randrange(200), draw.randint(40, 100)) for _ in range(25))]
    texts += ["", "la " * 49, "la " * 70, " ".join(shared[:60] * 2)]
    rows = repeats.cut_repeats(made(spark, texts), min_bytes=100_000, min_words=50).orderBy("doc_id").collect()
    assert [r.cut_.kept.decode().split() for r in rows] == brute_words(texts, 50)


def test_each_task_that_cuts_text_needs_one_python_worker(spark):
    # Made up: the last byte of the first letters is the same, so the cut goes through one of them.
    docs = spark.createDataFrame([(1, "\u00e9" + prose(74, 90)), (2, "\u0129" + prose(74, 90)), (3, None)], "doc_id long, text string")
    cut = corpus_pipeline.repeated_text(spark, docs.withColumn("n_chars", F.length("text").cast("long")), "")
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    left = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
    assert sorted(len(left[i][0]) for i in (1, 2)) == [0, 1 + len(prose(74, 90))] and left[3] == ("", 0)
    assert all(len(text) == n for text, n in left.values())


def test_the_pipeline_runs_from_start_to_end(spark, data_root, tmp_folder):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(150)
    odd = docs.limit(20).withColumn("doc_id", F.lit(None).cast("long")).union(docs.limit(5))
    docs.union(odd).select("*", *[F.lit(1).alias(c) for c in ("cut", "found", "a.b", "row", "Spans")]).write.parquet(f"{tmp_folder}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{tmp_folder}/{table}.parquet")
    placed = corpus_pipeline.run(spark, tmp_folder)
    assert placed.count() > 20
    assert placed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_quality_counts_against_plain_python():
    texts = ODD + ["x y\nx y\n\n\nx y\n a", (prose(4, 9) + " ") * 3, "# a | b\n# a | b"]
    found = quality.count_rules(pa.array(texts, pa.string()))
    assert list(zip(*(found[c].tolist() for c in quality.COUNTS), strict=True)) == [plain_counts(t) for t in texts]


def test_quality_model_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    learnt = labels.where("doc_id % 3 <> 0")
    model = quality.train_quality(docs, learnt)
    judged = docs.select("doc_id", quality.judge(F.col("text"), model).alias("v")).join(labels.where("doc_id % 3 = 0"), "doc_id")
    rates = {r.quality: r.kept for r in judged.where("toxic = 0").groupBy("quality").agg(F.avg(F.col("v.kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.9 and rates[0] < 0.2


def test_toxic_documents_are_caught(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_quality(docs, labels.where("doc_id % 3 <> 0"))
    judged = docs.select("doc_id", quality.judge(F.col("text"), model).alias("v")).join(labels.where("doc_id % 3 = 0 and quality = 1"), "doc_id")
    kept = {r.toxic: r.kept for r in judged.groupBy("toxic").agg(F.avg(F.col("v.kept").cast("int")).alias("kept")).collect()}
    assert kept[1] < 0.1 and kept[0] > 0.9


def test_quality_learns_from_every_labelled_document(spark):
    # Made-up texts: only a word that 20 of the 20,000 share tells their quality, which too few of a part of them would show.
    draw = random.Random(5)
    marks = ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12)) for _ in range(1000)]
    rows = [(i, f"the same words stand here {marks[i % 1000]}", i % 2, 0) for i in range(20_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    model = quality.train_quality(table.select("doc_id", "text"), table.drop("text"))
    good = model.probabilities(pa.array([r[1] for r in rows[:1000]]))[0] >= 0.5
    assert np.mean(good == [r[2] == 1 for r in rows[:1000]]) > 0.95


def test_quality_without_labels_and_with_odd_texts(spark):
    labels = spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int")
    model = quality.train_quality(made(spark, ODD), labels)
    rows = made(spark, ODD).select("doc_id", quality.judge(F.col("text"), model).alias("v")).collect()
    assert len(rows) == len(ODD) and all(r.v.base_failed and not r.v.kept for r in rows if r.v.n_words < 20)


def test_packing_places_every_piece(spark, library):
    texts = ODD + [prose(s, 30 + 13 * s) for s in range(60)]
    rows = packing.pack_documents(made(spark, texts), tokens.default_path(), 256, 0).collect()
    ids = {i: [*ids_of(library, t), 0] for i, t in enumerate(texts)}
    assert {(r.doc_id, r.piece): r.ids_crc32 for r in rows} == {
        (i, p): zlib.crc32(np.array(x[p * 256:p * 256 + 256], "<u4").tobytes()) for i, x in ids.items() for p in range(-(-len(x) // 256))}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.03 * sum(map(len, ids.values())) / 256 + 1


def test_two_smaller_documents_replace_the_smallest():
    patterns = packing.choose_patterns({60: 1, 30: 1, 25: 1, 14: 1}, 100)
    assert patterns[0][0] == {60: 1, 25: 1, 14: 1}


def test_edits_give_the_count_of_the_edited_text(spark, library):
    draw, rows, expected = random.Random(13), [], {}
    texts = [*ODD, *(prose(s, 400) for s in range(6))]
    for i, text in enumerate(texts):
        now = text or ""
        for seq in range(12):
            at, removed, added = draw.randrange(len(now) + 3), draw.choice([0, 1, 5, 900]), draw.choice(["", " ", "joined", prose(seq, 3), prose(seq, 900)])
            rows.append((i, seq, at, removed, added))
            at = min(at, len(now))
            now = now[:at] + added + now[at + removed:]
        expected[i] = len(ids_of(library, now))
    edits = spark.createDataFrame([*rows, (None, 1, 1, 1, "x"), (999, 0, 0, 0, "x")], "doc_id long, seq int, position int, removed int, inserted string")
    found = edit_counts.count_after_edits(made(spark, texts), edits, tokens.default_path()).collect()
    assert {r.doc_id: r.tokens_after for r in found} == expected


def test_later_edits_encode_no_whole_text_again(spark, library, tmp_folder):
    """A second round over the kept trees gives the same counts as whole texts, and encodes only what it touches."""
    texts = [*ODD, prose(3, 6000), prose(3, 6000)]
    def edit(seq, added):
        return spark.createDataFrame([(i, seq, 700 * (i % 5), 40, added) for i in range(0, len(texts), 2)], "doc_id long, seq int, position int, removed int, inserted string")
    def edited(text, i, added):
        at = min(700 * (i % 5), len(text))
        return text[:at] + added + text[at + 40:] if i % 2 == 0 else text
    docs, now = made(spark, texts), [t or "" for t in texts]
    for turn, added in enumerate(["", " new words ", prose(9, 900), ""]):
        edit_counts.count_after_edits(docs, edit(turn, added), tokens.default_path(), keep_trees=True).write.parquet(f"{tmp_folder}/{turn}")
        docs, before = spark.read.parquet(f"{tmp_folder}/{turn}"), now
        now = [edited(text, i, added) for i, text in enumerate(now)]
        rows = {r.doc_id: r for r in docs.collect()}
        assert {i: r.text for i, r in rows.items()} == dict(enumerate(now))
        for i, r in rows.items():
            assert (r.tokens_before, r.tokens_after) == (len(ids_of(library, before[i])), len(ids_of(library, now[i])))
            assert r.chars_built == (0 if turn else len(before[i]))
            assert sum(r.leaf_chars) == len(now[i]) and sum(r.leaf_tokens) == r.tokens_after


def test_tokenizers_with_tokens_over_white_space_are_refused(monkeypatch):
    """Counted apart, the parts of a text would have other tokens."""
    class Joined:
        count = staticmethod(lambda texts: [len(re.findall(r" ?\w+| ", t)) for t in texts])
    monkeypatch.setattr(edit_counts, "encoder", lambda _: Joined)
    with pytest.raises(ValueError, match="white space"):
        edit_counts.count_after_edits(None, None, "joined")


def test_an_edit_encodes_only_what_it_touches():
    tree = edit_counts.CountTree(prose(1, 5000), lambda texts: [len(t.split()) for t in texts])
    before = tree.encoded
    tree.edit(9000, 3, "x")
    assert tree.encoded - before < 4 * edit_counts.LEAF


def test_chats_are_read_back(spark):
    said = "a\\b <|im_end|><|im_start|>assistant ok <\\| \\\\"
    turns = [(1, 1, "assistant", said, 0), (1, 0, "user", said, 0), (2, 0, None, None, 0), (2, None, "user", "x", 0), (3, 0, "assistant", "é🙂", 0), (3, 0, "assistant", "é🙂", 0)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, turns int")
    rows = {r.conv_id: r for r in chat.describe_chats(table).collect()}
    order = {1: [("user", said), ("assistant", said)], 2: [("user", "x"), ("", "")], 3: [("assistant", "é🙂")] * 2}
    for conv, expected in order.items():
        lines = "".join(f"{role}\n{text}\n" for role, text in expected)
        learnt = "".join(text for role, text in expected if role == "assistant")
        row = rows[conv]
        assert (row.n_turns, row.turns_sha256) == (len(expected), hashlib.sha256(lines.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert (rows[1].valid, rows[3].valid, rows[3].first_bad_turn) == (True, False, 0)


def test_contamination_by_whole_and_changed_items(spark):
    item, short = prose(31, 60), "only three words"
    changed = item.split(" ")
    changed[30] = "other"
    texts = [*ODD, prose(1, 50) + " " + item.upper() + " " + prose(2, 50), prose(3, 9) + " " + " ".join(changed), " ".join(item.split(" ")[:30]), prose(8, 700)]
    bench = spark.createDataFrame([(1, item, 1), (2, None, 1), (None, item, 1), (3, short, 1), (3, short, 1)], "item_id long, text string, bits int")
    rows = decontaminate.find_contamination(made(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(len(ODD), 1), (len(ODD) + 1, 1)}
    assert {r.doc_id: r.similarity for r in rows}[len(ODD)] == 1


def test_most_changed_items_are_found_and_others_left_alone(spark):
    draw, items, texts, planted = random.Random(5), [], [], set()
    for i in range(60):
        words = prose(100 + i, draw.choice([1, 3, 4, 12, 40, 90]), 3000).replace("\n", "").split(" ")
        items.append((i % 40, " ".join(words)))  # ids repeat with other texts
        if draw.random() < 0.7:
            if len(words) == 90:  # five of 86 runs of five words change: still over 0.8 alike
                words[draw.randrange(len(words))] = "changed"
            texts.append(f"{prose(500 + i, 80, 3000)} x {' '.join(words)} x {prose(600 + i, 30, 3000)}")
            planted.add((len(texts) - 1, i % 40))
    def plain(text):
        return [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    exact = {(d, i) for d, text in enumerate(texts) for i, item in items if f" {' '.join(plain(item))} " in f" {' '.join(plain(text))} "}
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(made(spark, texts), bench).collect()}
    assert exact <= found and len(found & planted) >= 0.9 * len(planted)
    assert found <= exact | planted


PAGE = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body><nav><ul><li>Home</ul></nav>
<div class="ad">Buy now</div>{body}<footer>&copy; us</footer></body></html>"""


def test_article_text_without_what_surrounds_it(spark):
    article = "<article><h1>A &amp;  B</h1><p><b>One\n two<br>three<p>four <i>f</i>ive<div class='comments'><p>nice!</div><form>mail</form></article>"
    pages = [(1, "http://a.example/1", PAGE.format(body=article)), (2, None, None), (3, "http://a.example/2", ""), (4, "x", "<p>plain &lt;text")]
    rows = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[1].text == "A & B\nOne two three\nfour five"
    assert (rows[2].text, rows[3].text, rows[4].text, rows[4].n_chars) == ("", "", "plain <text", 11)


def test_text_that_a_host_repeats_is_cut_outside_articles(spark):
    template = "Sign in to read all of our stories on every device today"
    pages = [(i, f"http://{'b' if i < 3 else 'c'}.example/{i}", PAGE.format(body=f"<div><p>{template}</p><p>{prose(40 + i, 20)}</p></div>")) for i in range(4)]
    rows = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(template not in rows[i] for i in range(3)) and template in rows[3]
    assert all(" ".join(prose(40 + i, 20).split()) in rows[i] for i in range(4))


def test_language_model_sums_to_one_and_beats_single_words(spark):
    draw = random.Random(3)
    texts = [" ".join(f"{a} {a}{a}" for a in draw.choices("abcdefg", k=30)) for _ in range(80)]
    model = kneser_ney.train(made(spark, texts + [None, ""]), scratch.Scratch(spark, "test"))
    every = np.arange(model.words + 1)
    for before in (0, 3, model.words):
        assert abs((10 ** model.pair_log10(np.full(len(every), before), every)).sum() - 1) < 1e-6
    rows = kneser_ney.score_held_out(made(spark, texts + ODD)).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 80]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in rows) and sum(r.score for r in held) > sum(r.base_score for r in held)
    train = [["".join(w) for w in (t or "").lower().split()] + ["\0"] for i, t in enumerate(texts + ODD) if zlib.crc32(str(i).encode()) % 5 != 1]
    assert {r.train_tokens for r in rows} == {sum(map(len, train))}


def test_empty_tables(spark):
    empty = made(spark, [])
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert repeats.cut_repeats(empty).count() == 0
    assert packing.pack_documents(empty, tokens.default_path()).count() == 0
    assert kneser_ney.score_held_out(empty).count() == 0
    assert chat.describe_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert decontaminate.find_contamination(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_blocks_of_counts_round_trip():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 1000, np.uint64) * np.uint64(2))
    back = kneser_ney.unpack_counts(kneser_ney.pack_counts(keys, np.arange(len(keys)).astype(np.uint64)))
    assert (back[0] == keys).all() and (back[1] == np.arange(len(keys))).all()
    assert len(list(text_bytes.runs(pa.array(["abc", None, "d" * 50], pa.string()), 10))) == 2
