"""Quality rules from how well a public tokenizer fits a text."""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import saved
from faultline.llm.wordhash import WordHasher, chunks, mixed

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
REMEMBERED_WORDS = 300_000
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# How far beyond the usual spread a measure may lie in any case.
SLACK = {"chars_per_token": 0.05, "byte_share": 0.01, "token_entropy": 0.05}


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a run of three that occurs at least twice."""
    if len(words) < 4:
        return 0
    runs = mixed(mixed(words[:-2] + words[1:-1] * np.uint64(3)) + words[2:])
    _, place, times = np.unique(runs, return_inverse=True, return_counts=True)
    again = times[place] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(runs) + i] |= again
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier one."""
    return sum(n - 1 for line, n in Counter(text.split(b"\n")).items() if n > 1 and line.split())


class Vocabulary:
    """Tokens of words under a SentencePiece model, which never joins words."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(n) for n in range(self.pieces.get_piece_size())])
        self.memory: dict[int, bytes] = {}

    def tokens(self, texts: list[bytes], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words of ``texts``, whose hashes are ``words``, and where each word's begin and end."""
        if len(self.memory) > REMEMBERED_WORDS:
            self.memory.clear()
        distinct, first, place = np.unique(words, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if unseen := [n for n, key in enumerate(keys) if key not in self.memory]:
            written = b" ".join(texts).split()
            found = self.pieces.encode([written[first[n]].decode("utf-8", "replace") for n in unseen], num_threads=1)
            self.memory.update((keys[n], array("i", tokens).tobytes()) for n, tokens in zip(unseen, found))
        packed = [self.memory[key] for key in keys]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ends = np.concatenate([[0], np.cumsum(sizes[place])])
        shift = (np.cumsum(sizes) - sizes)[place] - ends[:-1]
        return (np.frombuffer(b"".join(packed), np.int32)[np.arange(ends[-1]) + np.repeat(shift, sizes[place])], ends)

    def measures(self, tokens: np.ndarray, chars: int) -> tuple[float, float, float] | tuple[None, None, None]:
        """Characters per token, share of byte-fallback tokens, and entropy of the tokens from 0 to 1.

        Entropy is relative to that of as many tokens all different.
        """
        total = len(tokens)
        if not total:
            return None, None, None
        seen = np.bincount(tokens)
        some = seen[seen > 0] / total
        entropy = -(some * np.log2(some)).sum() / np.log2(total) if total > 1 else 1.0
        return chars / total, float(self.is_byte[tokens].mean()), float(entropy)


def _measured(docs: DataFrame, id_col: str, text_col: str, group_col: str, model: bytes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, hasher = Vocabulary(model), WordHasher()
        for batch in batches:
            rows = []
            texts = batch.column("text").to_pylist()
            for _, chunk in chunks(texts):
                words, edges = hasher.words(chunk)
                tokens, ends = vocabulary.tokens(chunk, words)
                for text, a, b in zip(chunk, edges, edges[1:]):
                    decoded = text.decode("utf-8", "replace")
                    chars = len(decoded) - sum(map(decoded.count, SPACES))
                    rows.append((b - a, chars, sum(text.count(s) for s in SYMBOLS), repeated_lines(text),
                                 repeated_words(words[a:b]), *vocabulary.measures(tokens[ends[a]:ends[b]], chars)))
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("kind"), *(pa.array(c, pa.int64()) for c in columns[:5]),
                     *(pa.array(c, pa.float64()) for c in columns[5:])],
                    ["id", "kind", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *MEASURES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                       F.col(group_col).cast("string").alias("kind"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, kind string, n_words long, "
                                "word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                + ", ".join(f"{m} double" for m in MEASURES))


def judge(docs: DataFrame, id_col: str, text_col: str, group_col: str, tokenizer: str | None = None,
          spread: float = 3.0) -> DataFrame:
    """Keep texts that pass two basic rules and that the tokenizer splits as it splits others of their language.

    Basic rules: at least 50 words, and at most half of them in a run of three
    words found twice.  The measures of ``Vocabulary.measures`` must each lie
    within a band for the row's ``group_col`` (its language or script, null is
    one group): the quartiles of all texts that pass the basic rules, widened by
    ``spread`` times their distance and a fixed slack.

    Returns one row per input row: ``id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, the three measures (null
    without a word), ``base_failed`` and ``kept``.  ``tokenizer`` is the path of a
    SentencePiece model with byte fallback, by default ``piece_bpe_32k.model``
    in the folder TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = saved(_measured(docs, id_col, text_col, group_col, model).withColumn("base_failed", failed))
    quartiles = rows.where("not base_failed").groupBy(F.col("kind").alias("_kind")).agg(
        *(F.percentile_approx(m, [0.25, 0.75]).alias(f"_{m}") for m in MEASURES))
    kept = ~F.col("base_failed")
    for m in MEASURES:
        low, high = F.col(f"_{m}")[0], F.col(f"_{m}")[1]
        room = spread * (high - low) + SLACK[m]
        kept &= F.col(m).between(low - room, high + room)
    return (rows.join(saved(quartiles), F.col("kind").eqNullSafe(F.col("_kind")), "left")
            .withColumn("kept", F.coalesce(kept, F.lit(False)))
            .drop("kind", "_kind", *(f"_{m}" for m in MEASURES)))
