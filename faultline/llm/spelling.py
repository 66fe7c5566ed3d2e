"""Grouping the spelling variants of words: each rare word is led to a much more frequent one that is one edit away."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import saved
from faultline.llm.wordhash import chunks

# A run of basic Latin and Latin-1 letters in UTF-8, A-Z already lower-cased.
LETTER_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]

# A word's frequency vector says how many of its letters are in each of these
# many groups.  A letter's group is its place among LETTERS modulo their number.
GROUPS = 12
# The words of a task agree in the counts of the first groups: in this many at least.
TOP = 3
# Words, and words that look for them, that one task compares at most.
BLOCK = 100_000
# A node of the trie with this many words or fewer isn't divided further.
LEAF = 4
PAIRS_AT_ONCE = 1 << 18


def word_counts(docs: DataFrame, text_col: str, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of enough code points that occur often enough.

    Words are maximal runs of the letters a to z and U+00C0 to U+00FF, with A-Z
    lower-cased.  Null texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in chunks(batch.column(0).to_pylist(), 1 << 22):
                counts = Counter(itertools.chain.from_iterable(LETTER_RUN.findall(t.lower()) for t in texts))
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()).cast(pa.string()),
                                                  pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "word string, n long")
    return (found.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


class Words:
    """Words as arrays of code points, in code-point order."""

    def __init__(self, words: list[str]) -> None:
        self.lengths = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        group = np.full(256, GROUPS)
        group[LETTERS] = np.arange(len(LETTERS)) % GROUPS
        cells = np.repeat(np.arange(len(words)), self.lengths) * (GROUPS + 1) + group[np.minimum(self.codes, 255)]
        self.vectors = np.bincount(cells, minlength=len(words) * (GROUPS + 1)).reshape(-1, GROUPS + 1)[:, :GROUPS]

    def _equal_run(self, a: np.ndarray, b: np.ndarray, step: int, most: np.ndarray) -> np.ndarray:
        """How many code points two words share from where ``a`` and ``b`` point, up to ``most``."""
        run, left = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
        while len(left):
            left = left[self.codes[a[left] + step * run[left]] == self.codes[b[left] + step * run[left]]]
            run[left] += 1
            left = left[run[left] < most[left]]
        return run

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether one inserted, deleted or replaced code point makes word ``a`` of each pair its word ``b``."""
        long, short = np.maximum(self.lengths[a], self.lengths[b]), np.minimum(self.lengths[a], self.lengths[b])
        same_start = self._equal_run(self.starts[a], self.starts[b], 1, short)
        same_end = self._equal_run(self.starts[a] + self.lengths[a] - 1, self.starts[b] + self.lengths[b] - 1, -1,
                                   short - same_start)
        return (same_start + same_end == long - 1) & (same_start < long)

    def candidates(self, queries: np.ndarray, index: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and an indexed word whose vectors one edit can turn into each other.

        The indexed words, sorted by their vectors, are a trie with a level for
        each letter group.  All queries go down it together, depth first.  An edit
        adds one letter, takes one away or does both, so on its way a query may
        once have one letter too many and once one too few.
        """
        index = index[np.lexsort(self.vectors[index].T[::-1])]
        todo = [(0, 0, len(index), queries, np.zeros(len(queries), np.int8))]
        while todo:
            level, lo, hi, here, spent = todo.pop()
            if level == GROUPS or hi - lo <= LEAF:
                at_once = max(1, PAIRS_AT_ONCE // (hi - lo))
                for at in range(0, len(here), at_once):
                    some = here[at:at + at_once]
                    yield np.repeat(some, hi - lo), np.tile(index[lo:hi], len(some))
                continue
            counts, asked = self.vectors[index[lo:hi], level], self.vectors[here, level]
            borders = [0, *(np.flatnonzero(np.diff(counts)) + 1), hi - lo]
            for first, end in zip(borders, borders[1:]):
                off = asked - counts[first]
                cost = np.where(off == 1, 1, np.where(off == -1, 2, 0)).astype(np.int8)
                goes_on = (np.abs(off) <= 1) & (spent & cost == 0)
                if goes_on.any():
                    todo.append((level + 1, lo + first, lo + end, here[goes_on], (spent | cost)[goes_on]))

    def near(self, queries: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and an indexed word that are one edit apart."""
        found, some, held = [(queries[:0], index[:0])], [], 0
        for pair in itertools.chain(self.candidates(queries, index), [None]):
            if pair is not None:
                some.append(pair)
                held += len(pair[0])
            if some and (pair is None or held >= PAIRS_AT_ONCE):
                a, b = (np.concatenate(side) for side in zip(*some))
                near = self.one_edit_apart(a, b)
                found.append((a[near], b[near]))
                some, held = [], 0
        a, b = zip(*found)
        return np.concatenate(a), np.concatenate(b)


def near_words(table: pa.Table) -> pa.Table:
    """For each word of a block with near words in it: how many, and the most frequent of them.

    Words that come from another part of the trie (``guest``) don't meet their
    near words there, so these are told of them here.
    """
    table = table.sort_by("word")
    names, n = table["word"], table["n"].to_numpy()
    guest, indexed = (table[c].to_numpy(zero_copy_only=False) for c in ("guest", "indexed"))
    a, b = Words(names.to_pylist()).near(np.flatnonzero(~indexed), np.flatnonzero(indexed))
    a, b = np.concatenate([a, b[guest[a]]]), np.concatenate([b, a[guest[a]]])
    order = np.lexsort((b, -n[b], a))
    word, first, count = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][first]
    return pa.table({"word": names.take(pa.array(word)), "near": names.take(pa.array(best)),
                     "near_n": pa.array(n[best], pa.int64()), "n_near": pa.array(count, pa.int64())})


def first_counts(levels: int) -> list[Column]:
    """A word's letters in each of the first ``levels`` groups."""
    return [F.regexp_count("word", F.lit("[" + "".join(map(chr, LETTERS[g::GROUPS])) + "]")) for g in range(levels)]


def shared_levels(words: DataFrame, most: int) -> int:
    """In how many first counts words must agree so that no more than ``most`` do, if any number is enough."""
    for levels in range(TOP, GROUPS):
        if not words.groupBy(*first_counts(levels)).count().where(F.col("count") > most).take(1):
            return levels
    return GROUPS


def nearest(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word (``near``, ``near_n``) of all words that have one.

    The top of the trie is dealt over Spark: words with the same first counts meet
    in one place, and each also visits the places that one edit can lead to.  Of
    two such places only one is visited by the other's words.  A crowded place is
    cut into blocks, and every part of its visitors sees every block.
    """
    counts = first_counts(shared_levels(words, block // 5))
    steps = [s for s in itertools.product((1, 0, -1), repeat=len(counts))
             if s.count(1) <= 1 and s.count(-1) <= 1 and next((x for x in s if x), 1) == 1]
    places = F.array(*(F.struct(F.array(*(c + x for c, x in zip(counts, s))).alias("place"), F.lit(any(s)).alias("guest"))
                       for s in steps))
    visits = saved(words.select("word", "n", F.explode(places).alias("x")).select("word", "n", "x.*"))
    sizes = visits.groupBy("place").agg(F.ceil(F.count_if(~F.col("guest")) / block).cast("int").alias("blocks"),
                                        F.ceil(F.count("*") / block).cast("int").alias("parts")).where("blocks > 0")
    placed = visits.join(sizes, "place")
    one_of = lambda number: F.pmod(F.xxhash64("word"), F.col(number)).cast("int")
    each_of = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
    asking = placed.select("word", "n", "guest", F.lit(False).alias("indexed"), "place",
                           one_of("parts").alias("part"), each_of("blocks").alias("block"))
    indexed = placed.where(~F.col("guest")).select("word", "n", "guest", F.lit(True).alias("indexed"), "place",
                                                   each_of("parts").alias("part"), one_of("blocks").alias("block"))
    found = asking.unionByName(indexed).groupBy("place", "part", "block").applyInArrow(
        near_words, "word string, near string, near_n long, n_near long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that ``forms`` (``word``, ``form``) leads it along.

    Each round doubles how far every word has come.
    """
    reached = saved(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while reached.where("moved").take(1):
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = saved(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return reached.select("word", "root")


def variants(words: DataFrame, ratio: int = 5, block: int = BLOCK) -> DataFrame:
    """The likely correct form of every word of ``word_counts``.

    Two words are near if they differ by one inserted, deleted or replaced code
    point.  A word's ``form`` is its most frequent near word, the first in
    code-point order of equals, if that is at least ``ratio`` times as frequent as
    the word; else null.  Returns ``word``, ``n``, ``n_near`` (its near words),
    ``form``, ``form_n`` (the form's occurrences) and ``root``, the last word when
    forms are followed, the word itself if it has none.
    """
    words = saved(words)
    known = F.col("near_n") >= ratio * F.col("n")
    judged = saved(words.join(nearest(words, block), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(known, F.col("near")).alias("form"), F.when(known, F.col("near_n")).alias("form_n")))
    return judged.join(roots(judged.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
