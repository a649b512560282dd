"""Corpus operators against brute force, round trips and held-out labels. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import textwrap
import tracemalloc

import pytest
from pyspark.sql import functions as F

from voltlake.llm import (
    brown_lm, chat_format, decontaminate, imatch, license_scan, pair_bpe, quality_rules, shard_tree, simhash, toxicity,
)
from voltlake.llm.components import connected_components
from voltlake.llm.text import words_of

ODD = [(1, None), (2, ""), (3, "   \n"), (4, "one"), (4, "one"), (None, "two words"), (5, "w " * 30_000)]
DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows, and columns that clash with results."""
    return spark.createDataFrame(ODD, DOCS).withColumn("score", F.lit("mine")).withColumn("n_words", F.lit("mine"))


def words(rng, n, vocabulary=60):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_leaks_equal_a_search_for_every_window(spark):
    rng = random.Random(1)
    items = [(k, words(rng, rng.choice([0, 2, 4, 12, 25]), 9)) for k in range(30)]
    docs = [(k, words(rng, rng.randrange(60), 9) + " " + rng.choice(items)[1].upper()) for k in range(60)]

    def expected(text):
        own, hit, found = words_of(text.encode()), set(), set()
        for item, passage in items:
            want = words_of(passage.encode())
            size = min(6, len(want))
            for at in range(len(want) - size + 1) if size else ():
                for k in range(len(own) - size + 1):
                    if own[k:k + size] == want[at:at + size]:
                        hit |= set(range(k, k + size))
                        found.add(str(item))
        return len(own), len(hit), sorted(found)

    frame, table = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    for block in (10_000, 60):
        got = decontaminate.find_leaks(frame, table, window=6, block_words=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_leaked"], r["leak_items"]) for r in got} == {k: expected(t) for k, t in docs}


def test_leaks_are_cut_and_mostly_leaked_documents_dropped(spark):
    passage = "a b c d e f g h i j k l"
    docs = spark.createDataFrame([(1, f"Keep, this! {passage} And so on: " + "x y z " * 5), (2, passage), (3, None)], DOCS)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = dict(decontaminate.decontaminate(docs, items).collect())
    assert got == {1: "Keep, this! \n And so on: " + "x y z " * 5, 3: None}


@pytest.mark.parametrize("crowd", [64, 0])
def test_fingerprint_links_equal_all_pairs(spark, crowd):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(3):
            value ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 5))})
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.link_fingerprints(frame, crowd)).collect()}
    group = {v: v for v in signed}
    for _ in signed:
        before = dict(group)
        for a in signed:
            group[a] = min(group[b] for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
        if group == before:
            break
    assert {v: roots.get(v, v) for v in signed} == group


def test_near_duplicates_keep_one_row_of_each_group(spark, odd):
    groups = simhash.near_duplicate_groups(odd).collect()
    assert len(groups) == len(ODD)
    assert {r["component_id"] for r in groups if r["fingerprint"] == 0} == {1}
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 5]


def test_shards_move_rows_only_into_the_new_one(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    placed = shard_tree.with_shard(rows, shard_tree.shard_tree(16), "doc_id")
    grown = shard_tree.with_slots(shard_tree.with_shard(placed, shard_tree.shard_tree(17), "doc_id", "later")).collect()
    assert {r["later"] for r in grown if r["later"] != r["shard"]} == {16}
    for shard in range(16):
        slots = sorted(r["slot"] for r in grown if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 170 < len(slots) < 330


def test_token_ids_equal_the_tokenizers_library_and_decode_back(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], pair_bpe.VOCABULARY)
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\xa0", "é", "中", "😀", "'s", "12", "!!", "<|endoftext|>", "aaaaaaa", "\r\n", "\0", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    encoder = pair_bpe.PairEncoder(pair_bpe.read_vocabulary(path))
    ids = encoder.encode_group(texts)
    known = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [memoryview(x).cast("I").tolist() for x in ids] == [x.ids for x in known]
    assert [encoder.decode(x).decode() for x in ids] == texts
    back = pair_bpe.decode(pair_bpe.encode(odd, path), path, out_col="back").collect()
    assert all(r["back"] == (r["text"] or "") for r in back) and len(back) == len(ODD)


def test_encoding_holds_no_object_for_every_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pair_bpe.VOCABULARY)
    encoder = pair_bpe.PairEncoder(pair_bpe.read_vocabulary(path))
    rng = random.Random(5)
    texts = [words(rng, 400, 20_000) for _ in range(1000)]
    tracemalloc.start()
    try:
        ids = encoder.encode_group(texts)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [encoder.decode(x).decode() for x in ids] == texts
    # 400,000 words: as Python strings they alone would take over 20 MB.
    assert most - sum(map(len, ids)) < 20e6


def test_transcripts_give_back_turns_that_look_like_marks(spark):
    rng = random.Random(4)
    parts = ["<", "|", ">", "\\", "end", "turn ", "<|end|>\n", "<|turn user|>", "x", "\n"]
    text = lambda: "".join(rng.choices(parts, k=rng.randrange(12)))
    turns = [(c, t, rng.choice(["user", "assistant", text()]), text()) for c in range(40) for t in range(4)]
    turns += [(41, 0, None, None), (None, 0, "assistant", "alone")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = chat_format.format_conversations(frame)
    masked = chat_format.text_under_mask(F.col("transcript"), F.col("loss_spans"))
    for r in done.select("conv_id", chat_format.parsed(F.col("transcript")).alias("back"), masked.alias("masked")).collect():
        own = [(role or "", said or "") for c, _, role, said in turns if c == r["conv_id"]]
        assert [tuple(t) for t in r["back"]] == own
        assert r["masked"] == "".join(said for role, said in own if role == "assistant")


def test_licence_notices_of_about_the_right_words(spark, odd):
    docs = spark.createDataFrame([
        (1, "Some text.\nReleased under the MIT License.\nMore."), (2, "licensed under the apache license version 2.0"),
        (3, "Released the hounds under the moon."),
    ], DOCS)
    got = {r["doc_id"]: [(n["line"], n["licence"]) for n in r["notices"]] for r in license_scan.find_notices(docs).collect()}
    assert got == {1: [(2, "MIT")], 2: [(1, "Apache-2.0")], 3: []}
    assert all(r["notices"] == [] for r in license_scan.find_notices(odd).collect())


def test_licence_notices_inside_lines_over_lines_and_in_full(spark):
    mit = next(text for licence, text in license_scan.NOTICES if licence == "MIT" and len(text) > 200)
    header = "Made-up header\n# " + "\n# ".join(textwrap.wrap(mit, 60)) + "\n# end\nimport os"
    full = dict(license_scan.full_texts())
    docs = spark.createDataFrame([
        (1, "Hello.\nThis file is released under the MIT License. It does nothing."), (2, header),
        (3, full["Apache-2.0"]), (4, "Title\n\n" + full["GPL-2.0"] + "\nReleased under the BSD License."),
        (5, "Released under the MIT License. Released under the MIT License."), (6, "the license of " * 9000),
    ], DOCS)
    got = {r["doc_id"]: [(n["line"], n["licence"]) for n in r["notices"]] for r in license_scan.find_notices(docs).collect()}
    last = full["GPL-2.0"].count("\n") + 4
    assert got == {1: [(2, "MIT")], 2: [(2, "MIT")], 3: [(2, "Apache-2.0")], 4: [(3, "GPL-2.0"), (last, "BSD")], 5: [(1, "MIT")] * 2, 6: []}


def test_fingerprints_tell_edits_from_other_texts(spark, odd):
    rng = random.Random(5)
    texts = [words(rng, 80, 900) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    known = imatch.lexicon(docs, low=0.005, high=0.3)
    edited = docs.withColumn("text", F.expr("substring(text, 1, length(text) - 30)"))
    own, cut = (dict(imatch.with_fingerprint(d, known).collect()) for d in (docs, edited))
    alike = lambda a, b: sum(x == y for x, y in zip(a, b) if x != imatch.NO_TERMS)
    assert sum(alike(own[k], cut[k]) > alike(own[k], own[(k + 1) % 300]) for k in own) > 290
    same = [r["fingerprint"] for r in imatch.with_fingerprint(odd, known).collect() if r["doc_id"] == 4]
    assert len(same) == 2 and same[0] == same[1]


def test_copies_of_a_text_keep_its_words_and_edits_stay_alike(spark):
    rng = random.Random(9)
    texts = [words(rng, 40, 900) for _ in range(100)]
    once, often = (spark.createDataFrame(list(enumerate(t)), DOCS) for t in (texts, texts + texts[:1] * 100))
    known = [{r["term"] for r in imatch.lexicon(docs, low=0.01, high=0.1).collect()} for docs in (once, often)]
    assert known[0] == known[1] != set()
    # No word of these is in the lexicon.
    text = " ".join(f"x{k}" for k in range(60))
    pair = spark.createDataFrame([(1, text), (2, text + " more")], DOCS)
    a, b = (r["fingerprint"] for r in imatch.with_fingerprint(pair, imatch.lexicon(once)).orderBy("doc_id").collect())
    assert a[0] != b[0] and sum(x == y != imatch.NO_TERMS for x, y in zip(a, b)) > 10


def labelled(spark):
    """Made-up texts: an insult marks the toxic ones, odd marks the poor ones."""
    rng = random.Random(6)
    rows = []
    for k in range(400):
        toxic, good = k % 4 == 0, k % 3 > 0
        text = words(rng, 40) + (" zogwort " if toxic else " ") + words(rng, 20)
        rows.append((k, text if good else text.replace(" ", "## "), int(toxic), int(good)))
    return spark.createDataFrame(rows, DOCS + ", toxic int, quality int")


def test_models_learn_held_out_labels(spark, odd):
    rows = labelled(spark)
    docs, labels = rows.select("doc_id", "text"), rows.where("doc_id < 300").select("doc_id", "toxic", "quality")
    later = rows.where("doc_id >= 300")
    machine = toxicity.train(docs, labels)
    assert all((r["score"] >= 0.5) == r["toxic"] for r in toxicity.with_toxicity(later, machine).collect())
    ensemble = quality_rules.train(docs, labels, trees=5, depth=2)
    assert 0 < len(ensemble.rules)
    assert all((r["score"] >= 0.5) == r["quality"] for r in quality_rules.with_quality(later, ensemble).collect())
    for scored in (toxicity.with_toxicity(odd, machine), quality_rules.with_quality(odd, ensemble)):
        assert [0 <= r["score"] <= 1 for r in scored.collect()] == [True] * len(ODD)
    assert toxicity.train(docs, labels.limit(0)).score(b"") == 0.5
    assert quality_rules.train(docs, labels.limit(0)).rules == {}


def test_toxicity_keeps_words_that_tell_only_as_a_pair(spark):
    # Made-up texts: toxic with exactly one of two words, so neither word alone goes with the label.
    rows = [(k, "same" + " zog" * (k % 2) + " mip" * (k // 2 % 2), int(k % 2 != k // 2 % 2)) for k in range(80)]
    frame = spark.createDataFrame(rows, DOCS + ", toxic int")
    machine = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert machine.rows_of(b"zog") and machine.rows_of(b"mip")


def test_class_model_is_a_distribution_and_beats_word_counts(spark, odd):
    rng = random.Random(7)
    # Two made-up languages: words of one never follow words of the other.
    texts = [" ".join(f"{'ab'[k % 2]}{rng.randrange(40)}" for _ in range(50)) for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    model, counts, n_tokens = brown_lm.train(docs, n_classes=4)
    assert n_tokens == 200 * 51
    assert abs((10 ** model.follows).sum(1) - 1).max() < 1e-9
    scored = brown_lm.with_scores(docs, model, counts).collect()
    assert all(r["score"] > r["base_score"] and r["n_known"] == 51 for r in scored)
    got = brown_lm.with_scores(odd, model, counts).collect()
    assert sorted(r["n_tokens"] for r in got) == [1, 1, 1, 2, 2, 3, 30_001]
    empty = brown_lm.train(docs.limit(0))
    assert brown_lm.with_scores(docs.limit(0), empty[0], empty[1]).count() == 0
