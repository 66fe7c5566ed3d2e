"""The conversation trie, chat formatting and spelling variants against plain versions, on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faultline.llm import chats, prefixes, spelling

# Conversations made up for the tests: (conversation, turn, role, text).
TURNS = "conv long, turn long, role string, text string, id string, path int, turns int"


def conversations(spark, talks):
    rows = [(n, t, role, text, "x", 1, 2) for n, talk in talks.items() for t, (role, text) in enumerate(talk)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), TURNS)


def plain_trie(talks):
    members, ends = defaultdict(list), Counter()
    for n in sorted(talks):
        for depth in range(len(talks[n]) + 1):
            members[tuple(talks[n][:depth])].append(n)
    children, leaves, savings = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            savings[node] += (len(members[node]) - 1) * len(node[-1][1])
            for amounts, amount in ((children, 1), (leaves, leaves[node]), (savings, savings[node])):
                amounts[node[:-1]] += amount
    return sorted((len(p), members[p][0], members[p[:-1]][0] if p else -1, len(members[p]), children[p], leaves[p],
                   savings[p]) for p in members)


def found_trie(spark, turns, ids=None, group=1000):
    paths = prefixes.conversation_paths(turns, "conv", "turn", "role", "text", ids)
    return sorted((r.depth, r.id, -1 if r.parent_id is None else r.parent_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens) for r in prefixes.prefix_trie(paths, group).collect())


@pytest.mark.parametrize("group", [1000, 1])
def test_trie_of_conversations(spark, group):
    rng = random.Random(3)
    talks = {n: [(("user", "assistant")[t % 2], rng.choice(["", "a", "été \U0001f600", "b" * 5000]))
                 for t in range(rng.choice([1, 2, 3, 4, 5]))] for n in range(120)}
    talks |= {200 + n: talks[0] for n in range(30)} | {300: talks[1] + [("user", "on")] * 6, 301: talks[1] + [("user", "on")] * 7}
    turns = conversations(spark, talks)
    talks[-5] = talks[999] = []
    ids = spark.createDataFrame([(n,) for n in talks], "n long")
    assert found_trie(spark, turns, ids, group) == plain_trie(talks)


def test_trie_of_odd_conversations(spark):
    turns = conversations(spark, {1: [("user", "ab")]})
    assert found_trie(spark, turns.where("false")) == []
    null = spark.createDataFrame([(None, None, None, None, "x", 1, 2), (None, 0, "", "", "x", 1, 2),
                                  (7, 3, None, "", "x", 1, 2), (7, None, "", None, "x", 1, 2)], TURNS)
    assert found_trie(spark, null) == [(0, 7, -1, 2, 1, 1, 0), (1, 7, 7, 2, 1, 1, 0), (2, 7, 7, 2, 0, 1, 0)]
    # The border between role and text counts.
    split = conversations(spark, {1: [("us", "er")], 2: [("user", "")]})
    assert [r[0] for r in found_trie(spark, split)] == [0, 1, 1]


HOSTILE = ["", None, "<|end|>", r"<\|end|>", r"<\\|text|>", "<", "|", "\\", "<|", r"a<\|", "x\n<|role|>user<|text|>y", "$1 \\1",
           "</turn> ok", "<<||>>", "long " * 50_000]


def test_formatted_chats_read_back(spark):
    rng = random.Random(5)
    talks = {n: [(rng.choice(["user", "assistant", "assistant", None, "<|end|>"]), rng.choice(HOSTILE)) for _ in range(n % 9 + 1)]
             for n in range(60)}
    got = chats.format_chats(conversations(spark, talks), "conv", "turn", "role", "text").select(
        "id", chats.text_of(F.col("segments")).alias("text"), chats.learned_text(F.col("segments")).alias("learned"))
    rows = got.withColumn("turns", chats.turns_of(F.col("text"))).collect()
    assert len(rows) == len(talks)
    for row in rows:
        talk = [(role or "", text or "") for role, text in talks[row.id]]
        assert [tuple(t) for t in row.turns] == talk
        assert row.learned == "".join(text for role, text in talk if role == "assistant")
        blocks = 1 + sum(a[0] != b[0] for a, b in zip(talk, talk[1:]))
        assert row.text.count("<|role|>") == row.text.count("<|end|>") == blocks


def test_the_template_and_the_order_of_turns(spark):
    rows = [(None, 1, "user", "b"), (None, None, "system", "a"), (None, 2, "assistant", "c<|"), (None, 3, "assistant", "d")]
    turns = spark.createDataFrame(rows, "conv long, turn long, role string, text string")
    got = chats.format_chats(turns, "conv", "turn", "role", "text").collect()
    assert "".join(s.text for s in got[0].segments) == (
        r"<|role|>system<|text|>a<|end|><|role|>user<|text|>b<|end|><|role|>assistant<|text|>c<\|<|text|>d<|end|>")
    assert [s.text for s in got[0].segments if s.label] == [r"c<\|", "d"]
    assert chats.format_chats(turns.where("false"), "conv", "turn", "role", "text").count() == 0


def plain_variants(counts, ratio=5):
    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        return a != b and any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))

    near = {w: [x for x in counts if abs(len(x) - len(w)) <= 1 and one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (counts[w], len(near[w]), form[w], form[w] and counts[form[w]], root(w)) for w in counts}


@pytest.mark.parametrize("block", [100_000, 20])
def test_variants_equal_those_of_all_pairs(spark, block):
    rng = random.Random(7)
    base = ["".join(rng.choices("abeénst", k=rng.randint(4, 9))) for _ in range(60)] + ["a" * 300, "a" * 299, "\U0001f600ß", "x", ""]
    words = {w: rng.choice([1, 1, 30, 200]) for w in base}
    for word in base:
        for _ in range(4):
            at, letter = rng.randint(0, len(word)), rng.choice("abeénst\U0001f600")
            words[word[:at] + rng.choice([letter, ""]) + word[at + rng.randint(0, 1):]] = rng.choice([1, 6, 6, 1000])
    # A chain of forms, and two forms that are equally frequent.
    words |= {"chain": 5**5, "chai": 5**4, "cha": 5**3, "ch": 25, "tie": 1, "ties": 9, "tiea": 9}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.variants(table, block=block).collect()}
    assert got == plain_variants(words)


def test_word_counts(spark):
    texts = ["Straße STRASSE's été×2 ÉTÉ", None, "", "x" * 200_000, "straße, straße\n", "été"]
    docs = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n int, word string")
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    got = spelling.word_counts(docs, "text", min_length=1, min_count=1)
    assert dict(got.collect()) == expected
    assert {r.word for r in spelling.word_counts(docs, "text", min_length=4, min_count=3).collect()} == {"straße"}
    assert spelling.variants(got.where("false")).count() == 0
