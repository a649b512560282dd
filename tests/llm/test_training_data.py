"""Packing, conversation tries and hard negatives against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltlake.llm import hard_negatives, packing, prefix_trie, toxicity

TURNS = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("seed", range(40))
def test_runs_fill_sequences_as_best_fit_decreasing_does(seed):
    rng = random.Random(seed)
    window = rng.choice([7, 16, 50])
    counts = {n: rng.randrange(1, 30) for n in rng.sample(range(1, window + 1), rng.randrange(1, 7))}
    rooms: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [room for room in rooms if room >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append(min(fitting, default=window) - length)
    runs, held = sorted(packing.best_fit_runs(counts, window)), defaultdict(list)
    for length, n in counts.items():
        for piece in range(n):
            _, first_piece, each, sequence, offset = [r for r in runs if r[0] == length and r[1] <= piece][-1]
            after = piece - first_piece
            held[sequence + after // each].append((offset + after % each * length, length))
    for pieces in held.values():
        ends = [0, *[offset + length for offset, length in sorted(pieces)]]
        assert ends[:-1] == [offset for offset, _ in sorted(pieces)] and ends[-1] <= window
    assert sorted(held) == list(range(len(held)))
    assert sorted(window - sum(n for _, n in pieces) for pieces in held.values()) == sorted(rooms)


def test_word_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    rng = random.Random(5)
    parts = ["a", "The", " ", "  ", "\n", "\xa0", "é", "É", "é", "中", "😀", "'s", "12", "!!", ".", ",", "<|endoftext|>",
             "<|EndOfText|>", "\x01", " \x01 ", "İ", "Σ", "word", "ß", "\x1c", "$$"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    encoder, library = packing.WordEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    want = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for at in range(0, len(texts), 300):
        got = encoder.encode([text.encode() for text in texts[at:at + 300]])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want[at:at + 300]


def test_packed_sequences_hold_every_token_once(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "long " * 5000] + ["same text again"] * 50 + ["w " * rng.randrange(90) for _ in range(200)]
    docs = spark.createDataFrame([(k, text, "mine") for k, text in enumerate(texts)], "doc_id long, text string, offset string")
    packed = packing.pack(packing.cut_documents(docs, window=64), 64)
    rows = packed.collect()
    lengths = Counter()
    for row in rows:
        assert len(row["token_ids"]) == row["length"] <= 64
        lengths[row["doc_id"]] += row["length"]
    assert lengths == {k: len((text or "").split()) + 1 for k, text in enumerate(texts)}
    assert all(row["token_ids"] == [packing.END_ID] for row in rows if row["doc_id"] < 3)
    made = {row["sequence_id"]: row for row in packing.sequences(packed).collect()}
    for row in rows:
        ids = made[row["sequence_id"]]["token_ids"]
        assert ids[row["offset"]:row["offset"] + row["length"]] == row["token_ids"]
    assert sum(len(row["token_ids"]) for row in made.values()) == sum(lengths.values())
    assert packing.pack(packing.cut_documents(docs.limit(0))).count() == 0


def plain_trie(turns, named=()):
    """Every beginning of every conversation, compared as text."""
    said = defaultdict(list, {conv: [] for conv in named})
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(row[2:] for row in sorted(rows)) for conv, rows in said.items()}
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(prefix_trie.WORD, node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * words
            leaves[node[:depth]] += not children[node]
    return {
        (min(convs), len(node)): (
            min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
            sha256(",".join(str(c) for c in sorted(convs) if paths[c] == node).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


@pytest.mark.parametrize("stretch", [4096, 3])
def test_trie_equals_a_comparison_of_whole_conversations(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    rng = random.Random(7)
    turns = [(k, 0, "user", None) for k in (900, 901)] + [(None, 0, "user", "lost"), (902, None, None, "first of all"), (902, 1, "user", "b")]
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 4, 5, 9, 13])):
            turns.append((conv, turn * rng.choice([1, 1, 1]), "user", rng.choice(["a b", "a b", "a b", "c"])))
    turns += [(conv, turn, "user", f"the same {turn}") for conv in range(200, 230) for turn in range(6)]
    rng.shuffle(turns)
    named = [5000, 5001]
    frame = spark.createDataFrame(turns, TURNS).withColumn("depth", F.lit("mine"))
    rows = prefix_trie.prefix_trie(frame, spark.createDataFrame([(c,) for c in named], "conv_id long")).collect()
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) and got == plain_trie(turns, named)


def test_trie_of_nothing_and_of_repeated_turns(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    turns = [(1, 0, "user", "hello there"), (1, 0, "user", "hello there")]
    rows = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS)).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows} == plain_trie(turns)


def plain_negatives(rows, anchors):
    used = [r for r in rows if None not in r]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for anchor, label, vector in used:
        if anchor not in anchors:
            continue
        best = sorted((-dot(vector, v), i, own) for i, own, v in used if i != anchor)
        for positive in [x for x in best if x[2] == label][:5]:
            inside = [x for x in best if x[2] != label and -50 * positive[0] <= -100 * x[0] <= -95 * positive[0]]
            out |= {(anchor, positive[1], k, x[1], -positive[0], -x[0]) for k, x in enumerate(inside[:3], 1)}
    return out


@pytest.mark.parametrize("per_pass", [4096, 7])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, per_pass):
    monkeypatch.setattr(hard_negatives, "ANCHORS_A_PASS", per_pass)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    rng = random.Random(8)
    rows = [(k, rng.randrange(4), [rng.randrange(-9, 10) for _ in range(20)]) for k in range(400)]
    rows += [(k, rng.randrange(2), [5] * 20) for k in range(400, 440)]  # ties
    rows += [(440, None, [1] * 20), (441, 1, None), (None, 1, [9] * 20), (442, 77, [9] * 20), (443, 2, [4] * 6), (444, 1, [])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("mine"))
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 20 == 2).collect()
    want = plain_negatives(rows, {r[0] for r in rows if r[0] is not None and r[0] % 20 == 2})
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_vectors_with_parts_that_are_no_numbers_are_left_out(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(hard_negatives.whole_numbers(F.col("v")).alias("v"))
    assert [r["v"] for r in got.collect()] == [[128, -1], None, None, None, None, []]


def test_toxicity_learns_words_that_tell_only_as_a_pair(spark):
    rng = random.Random(9)

    def texts(n):
        for k in range(n):
            rude, group = rng.random() < 0.5, rng.random() < 0.5
            words = [f"w{rng.randrange(60)}" for _ in range(8)] + ["rude"] * rude + ["group"] * group
            yield k, " ".join(rng.sample(words, len(words))), int(rude != group)

    known, new = (spark.createDataFrame(list(texts(n)), "doc_id long, text string, toxic int") for n in (1000, 300))
    machine = toxicity.train(known.drop("toxic"), known.drop("text"))
    judged = toxicity.with_toxicity(new, machine).collect()
    assert sum((row["score"] >= 0.5) == row["toxic"] for row in judged) >= 285
