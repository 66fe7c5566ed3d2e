"""Scoring texts with a word bigram model that backs off to single words."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.wordhash import MIX, WordHasher, mixed

# Bytes of text whose words are counted and scored together.
BLOCK_BYTES = 12 << 20
START, END = np.uint64(0x1D8E4E27C47D124F), np.uint64(0xA24BAED4963EE407)


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every token (words, then one end for each text), of the token before it, and the text it is in."""
    words, edges = WordHasher().words([(text or b"").lower() for text in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(edges) + 1)
    tokens = np.full(len(text), END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(edges))] = words
    before = np.concatenate([[START], tokens[:-1]])
    before[before == END] = START
    return tokens, before, text


def _pairs(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mixed(before * MIX + tokens)


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted 64-bit keys are cut into ``parts`` equal ranges of their values."""
    inner = np.array([part * 2**64 // parts for part in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, inner), [len(keys)]])


def _packed(counts: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold the largest."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64) if n else np.zeros(0, np.int64)


ASKED = "part int, block int, words binary, word_counts binary, pairs binary, pair_counts binary"
ANSWERED = "block int, part int, words binary, pairs binary, types long, tokens long"


def _ask(parts: int):
    """For every block: its distinct words and pairs, with their training counts, cut by hash into parts."""
    def run(block: pa.Table) -> pa.Table:
        tokens, before, text = _tokens(block.column("text").to_pylist())
        trained = np.array(block.column("train").to_pylist(), float)[text]
        columns = []
        for keys in (tokens, _pairs(before, tokens)):
            distinct, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, trained).astype(np.int64)
            cuts = _cuts(distinct, parts)
            columns.append([distinct[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])
            columns.append([_packed(counts[a:b]) for a, b in zip(cuts, cuts[1:])])
        return pa.table([pa.array(range(parts), pa.int32()), pa.repeat(block.column("block")[0], parts),
                         *(pa.array(c, pa.binary()) for c in columns)],
                        ["part", "block", "words", "word_counts", "pairs", "pair_counts"])
    return run


def _answer(part: pa.Table) -> pa.Table:
    """Add up one part's counts over all blocks, and tell each block the totals of what it asked for, in its order."""
    totals, sums = [], (0, 0)
    for kind, counted in (("pairs", "pair_counts"), ("words", "word_counts")):
        keys = [np.frombuffer(x, np.uint64) for x in part.column(kind).to_pylist()]
        counts = [_unpacked(x, len(k)) for x, k in zip(part.column(counted).to_pylist(), keys)]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts)).astype(np.int64)
        sums = int((total > 0).sum()), int(total.sum())
        edges = np.cumsum([0, *map(len, keys)])
        totals.append(pa.array([_packed(total[place[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary()))
    rows = part.num_rows
    return pa.table([part.column("block"), part.column("part"), totals[1], totals[0],
                     pa.array([sums[0]] * rows), pa.array([sums[1]] * rows)],
                    ["block", "part", "words", "pairs", "types", "tokens"])


def _score(parts: int, prior: float):
    """Walk through the texts of a block with the part of the model that they need."""
    def run(block: pa.Table, model: pa.Table) -> pa.Table:
        model = model.sort_by("part")
        tokens, before, text = _tokens(block.column("text").to_pylist())
        counts = []
        for kind, keys in (("words", tokens), ("pairs", _pairs(before, tokens))):
            distinct, place = np.unique(keys, return_inverse=True)
            sizes = np.diff(_cuts(distinct, parts))
            counts.append(np.concatenate([_unpacked(x, n) for x, n in zip(model.column(kind).to_pylist(), sizes)])[place])
            if kind == "words":
                texts_trained = int(counts[0][tokens == END][0])
        word, pair = counts
        total, types = sum(model.column("tokens").to_pylist()), sum(model.column("types").to_pylist())
        # The root state knows single words.
        root = (word + 1) / (total + types + 1)
        # Reading a token leads to its own state, from which each pair seen in training is an arc.  The failure
        # arc leads back to the root and weighs the more, the less often the state was left in training.
        left = np.where(before == START, texts_trained, np.concatenate([[0], word[:-1]]))
        walked = np.log10((pair + prior * root) / (left + prior))
        by_text = lambda amounts: np.bincount(text, amounts, block.num_rows)
        return pa.table([block.column("id"), pa.array(by_text(None)), pa.array(by_text(word > 0).astype(np.int64)),
                         pa.array([total] * block.num_rows), pa.array(by_text(np.log10(root))), pa.array(by_text(walked))],
                        ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, id_col: str, text_col: str, train: Column, prior: float = 20.0) -> DataFrame:
    """The log10 probability of every text under a bigram model of the rows for which ``train`` is true.

    Tokens are words with A-Z lower-cased, then one end.  With c counting
    training tokens, N all and V distinct ones, a single token has probability
    (c + 1) / (N + V + 1), and after token h it has
    (c(h, token) + prior * single) / (c(h) + prior).  Both sum to 1.

    Returns one row per input row: ``id``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens`` (N), ``base_score`` (single tokens) and
    ``score``.  A null text is empty and scores its end; without training rows
    all tokens are equally unlikely.

    Every word and pair of the corpus is counted.  The model is never in one
    place: texts are dealt into blocks, each block asks for the counts of its own
    distinct words and pairs, and these are added up in as many parts as there
    are blocks.  An answer holds only counts, in the order of the question.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(1, math.ceil(size / BLOCK_BYTES))
    blocks = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                         F.coalesce(train, F.lit(False)).alias("train"),
                         F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int").alias("block"))
    answers = (blocks.groupBy("block").applyInArrow(_ask(parts), ASKED)
               .groupBy("part").applyInArrow(_answer, ANSWERED))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(parts, prior), f"id {blocks.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, "
                              "train_tokens long, base_score double, score double")
