"""Corpus operators against plain versions of the same question, on small made-up texts."""

import itertools
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from faultline.llm import (backoff, contamination, fertility, language, mixing, passages, resampling, sharding, simhash,
                           urllists)
from faultline.operators.components import components

SCHEMA = "doc_id long, text string, source string, shard int, id string"
WORDS = [f"word{n}" for n in range(400)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def changed(text, seed, n):
    rng, words = random.Random(seed), text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, t, [None, "b", "a"][n % 3], 7, "x") for n, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "one", "One", "two words", "été \U0001f600", "... 123 ###", prose(1, 30_000)]


def test_components_of_a_chain_a_star_and_a_pair(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1001, 1100)]
    links = spark.createDataFrame(chain + star + star + [(5000, 4999), (7, 7)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {**{n: 0 for n in range(201)}, **{n: 1000 for n in range(1000, 1100)}, 5000: 4999, 4999: 4999}
    assert components(links.where("false")).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_size", [1000, 1])
def test_simhash_groups_equal_those_of_all_pairs(spark, bucket_size):
    base = prose(2, 300)
    texts = ODD + [base, base] + [changed(base, n, 1 + n % 3) for n in range(40)] + [prose(n, 50) for n in range(10, 20)]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    got = {r.id: (r.fingerprint % 2**64, r.component) for r in simhash.near_duplicates(
        documents(spark, texts), "doc_id", "text", bucket_size=bucket_size).collect()}
    assert got == {n: (prints[n], group[n]) for n in range(len(texts))}


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(spark):
    texts = [prose(n, 3) for n in range(2000)] + ODD
    rows = sharding.shard_report(documents(spark, texts), "doc_id", "text", 10).collect()
    assert len(rows) == len(texts)
    for shard in range(10):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 120 < len(slots) < 290
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {10}
    assert all((r["size"], r.text_crc32) == (len((texts[r.id] or "").encode()) + 16, zlib.crc32((texts[r.id] or "").encode()))
               for r in rows)


def test_heavier_shards_get_more(spark):
    shards = spark.range(6000).select(sharding.rendezvous_shard(F.col("id"), {0: 1.0, 1: 3.0, 2: 0.0}).alias("s"))
    counts = dict(shards.groupBy("s").count().collect())
    assert set(counts) == {0, 1} and 0.72 < counts[1] / 6000 < 0.78


def test_mix_reaches_targets_to_the_word_and_rows_follow_it(spark):
    texts = ODD[:-1] + [prose(n, 20 + n % 50) for n in range(300)]
    docs = documents(spark, texts)
    rows = mixing.mix(docs, "doc_id", "text", "source", (3, 1, 2), 1.5, 2).collect()
    assert sorted(r.id for r in rows) == list(range(len(texts)))
    sizes = {r.id: len((texts[r.id] or "").encode().split()) for r in rows}
    by_source, taken, target = Counter(), Counter(), {}
    for r in rows:
        source = [None, "b", "a"][r.id % 3]
        assert r["size"] == sizes[r.id] and 0 <= r.taken <= 2 * r["size"]
        by_source[source] += r["size"]
        taken[source] += r.taken
        target[source] = r.target
    level, total = 0.0, 1.5 * sum(by_source.values())
    weights = {"a": 3, "b": 1, None: 2}
    low, high = 0.0, total
    for _ in range(100):
        level = (low + high) / 2
        given = sum(min(2 * by_source[s], w * level) for s, w in weights.items())
        low, high = (level, high) if given < total else (low, level)
    for s, w in weights.items():
        assert target[s] == pytest.approx(min(2 * by_source[s], w * level)) and abs(taken[s] - target[s]) <= 1
    kept = mixing.mixed_rows(docs, "doc_id", "text", "source", (3, 1, 2), 1.5, 2)
    assert kept.columns == docs.columns
    words = Counter()
    for r in kept.collect():
        words[r.doc_id] += len(r.text.encode().split())
    assert words == Counter({r.id: r.taken for r in rows if r.taken})


def test_rows_without_an_id_or_with_a_repeated_one_pass_through_all_stages(spark, tmp_path):
    item, copy = prose(300, 30), prose(301, 80)
    rows = [(n, prose(400 + n, 60)) for n in range(20)]
    rows += [(None, prose(500 + n, 60)) for n in range(6)] + [(3, prose(510 + n, 60)) for n in range(2)]
    unique = {text for _, text in rows}
    rows += [(None, copy)] * 3 + [(50, copy)] * 2 + [(None, f"{prose(302, 30)} {item}"), (4, f"{prose(303, 30)} {item}")]
    spark.createDataFrame([(i, t, "x", "a") for i, t in rows], "doc_id long, text string, lang string, source string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)))
        if name == "benchmark decontamination":
            assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(
                [(i, t) for i, t in rows if t in unique] + [(50, copy)])
    # The mix takes 1.5 times the words of the one source.
    placed = docs.collect()
    assert sum(len(r.text.split()) for r in placed) == 1.5 * (28 * 60 + 80)
    assert {r.text for r in placed} >= unique | {copy}
    assert len({(r.shard, r.slot) for r in placed}) == len(placed)


def test_languages_of_held_out_texts(spark):
    vowels = {"x": "aeiou", "y": "äöüßy"}
    rng = random.Random(4)
    word = lambda lang: "".join(rng.choice("bdfgklmn") + rng.choice(vowels[lang]) for _ in range(rng.randint(1, 3)))
    rows = [(n, " ".join(word("xy"[n % 2]) for _ in range(20)), "xy"[n % 2]) for n in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 100"), "doc_id", "text", "lang")
    found = docs.where("doc_id >= 100").select("lang", language.language_of(F.col("text"), model).alias("x"))
    assert all(r.lang == r.x.lang_pred and 0 < r.x.score <= 1 for r in found.collect())
    odd = documents(spark, ODD).select(language.language_of(F.col("text"), model)["lang_pred"]).collect()
    assert [r[0] == "und" for r in odd] == [t is None or not any(c.isalpha() for c in t) for t in ODD]
    untrained = language.fit(docs.where("false"), "doc_id", "text", "lang")
    assert docs.select(language.language_of(F.col("text"), untrained)["lang_pred"]).distinct().collect()[0][0] == "und"


def test_bigram_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 20_000)
    texts = ODD + [prose(n % 30, 40) for n in range(60)]
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    one, two, left = Counter(), Counter(), Counter()
    for n, words in enumerate(tokens):
        if n % 4:
            one.update(words)
            two.update(zip(["start", *words], words))
            left.update(["start", *words[:-1]])
    total = sum(one.values()) + len(one) + 1
    for r in backoff.score_texts(documents(spark, texts), "doc_id", "text", F.col("doc_id") % 4 != 0, prior=20.0).collect():
        words = tokens[r.id]
        single = [(one[w] + 1) / total for w in words]
        after = [(two[h, w] + 20 * p) / (left[h] + 20) for h, w, p in zip(["start", *words], words, single)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(one[w] > 0 for w in words), sum(one.values()))
        assert r.base_score == pytest.approx(sum(map(math.log10, single)))
        assert r.score == pytest.approx(sum(map(math.log10, after)))


def test_benchmark_passages_are_found_exact_and_edited(spark):
    items = [prose(100 + n, 15 + n) for n in range(40)]
    texts = [f"{prose(n, 60)} {changed(item, n, n % 3)}, {prose(900 + n, 40)}".upper() for n, item in enumerate(items)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short"), (92, "")], "item long, text string")
    found = contamination.find_passages(documents(spark, texts + ODD), "doc_id", "text", benchmark, "item", "text").collect()
    pairs = {(r.id, r.item) for r in found}
    assert pairs <= {(n, n) for n in range(40)} and len(pairs) == len(found)
    assert pairs == {(n, n) for n in range(40)}
    nothing = contamination.find_passages(documents(spark, texts), "doc_id", "text", benchmark.where("false"), "item", "text")
    assert nothing.count() == 0


def test_a_document_may_begin_inside_a_benchmark_item():
    item = prose(100, 30)
    index = contamination.BenchmarkIndex([(7, item.encode())])
    texts = [prose(1, 50), " ".join(item.split()[1:]) + " " + prose(2, 50), prose(3, 50)]
    assert list(index.search([text.encode() for text in texts])) == [(1, 7, 1, 30, 0)]


@pytest.mark.parametrize("length", [5, 6, 10, 14, 19, 20, 37, 60])
def test_every_passage_with_a_fifth_of_its_words_changed_is_found(length):
    rng = random.Random(length)
    items = [prose(1000 * length + n, length) for n in range(60)]
    index = contamination.BenchmarkIndex([(n, item.encode()) for n, item in enumerate(items)])
    texts = []
    for n, item in enumerate(items):
        words = item.split()
        for place in sorted(rng.sample(range(length), length // 5), reverse=True):
            words[place:place + 1] = [["new"], [], [words[place], "new"]][rng.randrange(3)]
        texts.append(f"{prose(n, 30 * (n % 2))} {' '.join(words)} {prose(-n - 1, 30)}".encode())
    assert {(n, n) for n in range(60)} <= {(text, item) for text, item, *_ in index.search(texts)}


def test_passages_inside_other_paragraphs_repeat(spark):
    shared = f"{prose(50, 30)}. {prose(51, 60)}."
    near = shared.replace(shared.split()[60], "changed", 1)
    texts = [f"{prose(1, 40)}. {prose(2, 5)} {shared} {prose(3, 30)}", f"{prose(4, 12)}. {shared}", f"{near}\n{prose(5, 20)}",
             prose(6, 200), *ODD]
    found = passages.repeated_passages(documents(spark, texts), "doc_id", "text").collect()
    # The last of the odd texts begins with the same 39 words as the first text.
    assert {r.id for r in found} == {0, 1, 2, len(texts) - 1} and {r.first_id for r in found} == {0}
    assert all(r.removed == (r.id != 0) for r in found)
    assert any(texts[1].encode()[r.start:r.start + r.length].decode().strip() == prose(51, 60) + "." for r in found if r.id == 1)


def test_passages_of_short_lines_go_whole_and_as_far_as_they_are_equal(spark):
    lines = "\n".join(prose(60 + n, 4) + "." for n in range(12))
    cut = prose(80, 40)
    texts = [f"{prose(81, 20)} {lines}\n{prose(82, 6)} {cut}", f"{prose(83, 30)}\n{lines} {prose(84, 30)}",
             f"{prose(85, 30)}. {prose(86, 15)} {prose(82, 6)} {cut}"]
    found = passages.repeated_passages(documents(spark, texts), "doc_id", "text").collect()
    gone = {n: set() for n in range(3)}
    for r in found:
        if r.removed:
            gone[r.id].update(range(r.start, r.start + r.length))
    for n, shared in ((1, lines), (2, f"{prose(82, 6)} {cut}")):
        start = texts[n].index(shared)
        solid = {at for at in range(len(texts[n])) if not texts[n][at].isspace()}
        assert gone[n] & solid == set(range(start, start + len(shared))) & solid
    assert not gone[0]


def test_any_thirty_equal_words_repeat_wherever_they_stand(spark):
    shared = [prose(2000 + n, 30) for n in range(60)]
    texts = [f"{prose(n, 40 + n)} {s} {prose(700 + n, 70)}" for n, s in enumerate(shared)]
    texts += [f"{prose(500 + n, 33)} {s} {prose(600 + n, 50 + n)}".upper() for n, s in enumerate(shared)]
    docs = documents(spark, texts).union(spark.createDataFrame([(None, texts[0], None, None, None)], SCHEMA))
    found = passages.repeated_passages(docs, "doc_id", "text").where("removed").collect()
    assert {(r.id, r.first_id) for r in found} == {(60 + n, n) for n in range(60)}
    for n, words in enumerate(shared):
        start = texts[60 + n].lower().index(words)
        gone = {at for r in found if r.id == 60 + n for at in range(r.start, r.start + r.length)}
        assert {at for at in range(start, start + len(words)) if texts[60 + n][at] != " "} <= gone
    assert passages.repeated_passages(docs.where("false"), "doc_id", "text").count() == 0


def test_a_whole_copy_is_one_passage(spark):
    text = f"{prose(1, 40)}. {prose(2, 9)}.\n{prose(3, 200)}"
    found = passages.repeated_passages(documents(spark, [prose(4, 50), text, text, text + " more", "short", "short"]),
                                       "doc_id", "text").collect()
    size = len(text.encode())
    assert [(r.start, r.length, r.words, r.first_id, r.removed) for r in found if r.id == 2] == [(0, size, 249, 1, True)]
    assert {r.id for r in found} == {1, 2, 3} and not any(r.removed for r in found if r.id == 1)
    gone = {at for r in found if r.id == 3 for at in range(r.start, r.start + r.length)}
    assert {at for at in range(size) if not text[at].isspace()} <= gone


def test_word_and_line_counts_of_quality_rules(spark):
    texts = ODD[:-1] + ["a b c a b c", "x\ny\nx\n\n\nx", "a b c d " * 20, prose(7, 80), "# * | " + prose(8, 60)]
    rows = {r.id: r for r in fertility.judge(documents(spark, texts), "doc_id", "text", "source").collect()}
    assert len(rows) == len(texts)
    for n, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        r = rows[n]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(len(w.decode()) for w in words), len(again), len(lines) - len(set(lines)))
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (r.base_failed and r.kept)


def test_resampling_prefers_texts_like_the_target(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SORTED_ROWS", 20)
    texts = [" ".join(random.Random(n).choices(WORDS[:200] if n % 2 else WORDS[200:], k=60)) for n in range(200)]
    docs = documents(spark, texts)
    rows = resampling.resample(docs, "doc_id", "text", docs.where("doc_id % 2 = 1 and doc_id < 60"), share=0.4).collect()
    assert sum(r.selected for r in rows) == 80 and all(r.id % 2 for r in rows if r.selected)
    assert resampling.resample(documents(spark, ODD), "doc_id", "text", docs.where("false")).count() == len(ODD)


def test_resampling_draws_the_share_also_from_repeated_rows(spark):
    docs = spark.createDataFrame([(n // 50, "the same words") for n in range(100)] + [(None, None)] * 20, "id long, text string")
    for share in (0.0, 0.3, 0.5, 1.0):
        rows = resampling.resample(docs, "id", "text", docs.where("id = 1"), share=share).collect()
        assert len(rows) == 120 and sum(r.selected for r in rows) == round(120 * share)


def test_lists_count_as_they_stood_at_the_fetch(spark):
    entries = spark.createDataFrame([
        ("spam", "bad.example", "2025-01-10", True), ("spam", "bad.example", "2025-03-01", False),
        ("spam", "bad.example", "2025-05-01", True), ("adult", "site.example/x", "2025-01-01", True),
        ("adult", None, "2025-01-01", True), ("spam", "Shop.example/Ads/X", "2025-01-01", True),
        ("spam", "shop.example/banners/", "2025-01-01", True)], "list string, pattern string, dated string, listed boolean").withColumn(
            "dated", F.col("dated").cast("timestamp"))
    cases = [("http://www.BAD.example:80/p?q", "2025-01-09", []), ("http://www.bad.example", "2025-01-10", ["spam"]),
             ("http://bad.example/", "2025-03-01", []), ("http://bad.example/", "2025-09-01", ["spam"]),
             ("http://notbad.example/", "2025-02-01", []), ("https://u@site.example/x/y", "2025-02-01", ["adult"]),
             ("https://site.example/xy", "2025-02-01", []), (None, "2025-02-01", []), ("no url", "2025-02-01", []),
             ("http://shop.example/Ads/X", "2025-02-01", ["spam"]), ("http://SHOP.example/Ads/X/y", "2025-02-01", ["spam"]),
             ("http://shop.example/banners/1.gif", "2025-02-01", ["spam"]), ("http://shop.example/banners", "2025-02-01", ["spam"]),
             ("http://shop.example/ads/x", "2025-02-01", []), ("http://bad.example/", None, [])]
    captures = spark.createDataFrame([(n, u, t, "x") for n, (u, t, _) in enumerate(cases * 2)],
                                     "page long, url string, at string, pattern string").withColumn("at", F.col("at").cast("timestamp"))
    got = {r.id: r.lists for r in urllists.active_listings(captures, "page", "url", "at", entries).collect()}
    assert got == {n: lists for n, (_, _, lists) in enumerate(cases * 2)}


def test_the_pipeline_drops_texts_in_no_known_language(spark, tmp_path):
    rng = random.Random(8)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(30))
    rows = [(n, text(letters), letters) for n in range(60) for letters in ("abcd", "efgh", "ijkl")]
    odd = [(900, text("абвг"), None), (901, "123 ...", "abcd"), (902, None, "abcd")]
    spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.known_language(spark, docs, str(tmp_path)).where("doc_id >= 900").count() == 0
    assert corpus_pipeline.known_language(spark, docs, str(tmp_path)).count() == len(rows)


def test_many_versions_of_a_sentence_are_not_all_compared(spark, monkeypatch):
    words = prose(90, 26).split()
    # Each version has a word of its own in the middle; the last two differ only in their last word.
    versions = [" ".join([*words[:13], f"own{n}", *words[14:]]) for n in range(40)]
    versions.append(versions[-1].rsplit(" ", 1)[0] + " other")
    compared, similar = [], passages._similar
    monkeypatch.setattr(passages, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    found = passages.repeated_passages(documents(spark, versions), "doc_id", "text", min_words=20).collect()
    assert {(r.id, r.first_id) for r in found} == {(39, 39), (40, 39)}
    # Every second call is for pairs beyond the one text that a bucket is compared with; all would be over 500.
    assert sum(compared[1::2]) < 40


def test_only_repeated_places_are_stored(spark, monkeypatch):
    stored, saved = [], passages.saved
    monkeypatch.setattr(passages, "saved", lambda df: stored.append(saved(df)) or stored[-1])
    assert passages.repeated_passages(documents(spark, [prose(n, 300) for n in range(9)]), "doc_id", "text").count() == 0
    assert not any(df.count() for df in stored if {"start", "before"} <= set(df.columns))
