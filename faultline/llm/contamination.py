"""Finding benchmark passages in a corpus, also with some words changed."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.common import id_and_text, rows_of, word_count
from faultline.llm.wordhash import MIX, WordHasher, chunks

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SHORTEST_ITEM = 5
# A passage may differ from its item in this share of the item's words.
CHANGED_WORDS = 0.2
# Words of benchmark text searched for in one pass over the corpus.
BLOCK_WORDS = 100_000
# Bytes of corpus text looked at together, few enough to stay in a processor's cache.
CHUNK_BYTES = 1 << 20
# Places of items looked at together.
PLACES_AT_ONCE = 1 << 20


def plain(text: bytes | None) -> bytes:
    """The text in lower case without ASCII punctuation."""
    return text.lower().translate(None, PUNCTUATION) if text else b""


def changes_allowed(words: int) -> int:
    """How many words of an item of this length a passage may change."""
    return int(words * CHANGED_WORDS)


def unchanged_run(words: int) -> int:
    """The length of the run of unchanged words that every passage of an item of this length has.

    The changes cut the words left unchanged into at most one more run than
    there are changes; the longest run has at least their mean length.
    """
    changes = changes_allowed(words)
    return math.ceil((words - changes) / (changes + 1))


def runs(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each length from 2 to ``longest``, a hash of the run of so many words that begins at each word."""
    hashes = words
    for length in range(2, min(longest, len(words)) + 1):
        hashes = hashes[:-1] * MIX + words[length - 1:]
        yield length, hashes


def bits_of(hashes: np.ndarray) -> np.ndarray:
    """A table that is true at the low bits of each hash, and at few other places."""
    table = np.zeros(1 << max(12, (16 * len(hashes)).bit_length()), bool)
    table[hashes & np.uint64(len(table) - 1)] = True
    return table


def among(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which hashes may be among those of the table from ``bits_of``?"""
    return table[hashes & np.uint64(len(table) - 1)]


@dataclass
class Runs:
    """All runs of one length in the items that are found by it, in the order of their hashes."""

    table: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


def fewest_edits(item: np.ndarray, text: np.ndarray) -> int:
    """Word edits between the item and that part of the text which is most like it."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for n, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[n], best]) - places) + places
    return int(row.min())


class BenchmarkIndex:
    """Short runs of words of benchmark items, by which all their passages are found.

    A passage within the allowed changes always shares an unchanged run with its
    item (see ``unchanged_run``), so looking up every run misses none.
    """

    def __init__(self, items: list[tuple[object, bytes]]):
        self.hasher = WordHasher()
        words, edges = self.hasher.words([plain(text) for _, text in items])
        kept = [(key, words[start:end]) for (key, _), start, end in zip(items, edges, edges[1:])
                if end - start >= SHORTEST_ITEM]
        self.keys, self.items = [key for key, _ in kept], [words for _, words in kept]
        self.lengths = np.array([len(words) for words in self.items], np.int64)
        self.allowed = np.array([changes_allowed(n) for n in self.lengths], np.int64)
        pairs, by_length = [np.zeros(0, np.uint64)], defaultdict(list)
        for n, words in enumerate(self.items):
            hashes = dict(runs(words, max(2, unchanged_run(len(words)))))
            pairs.append(hashes[2])
            by_length[max(hashes)].append((n, hashes[max(hashes)]))
        self.pairs = bits_of(np.concatenate(pairs))
        self.runs = {length: self._sorted(found) for length, found in by_length.items()}

    @staticmethod
    def _sorted(found: list[tuple[int, np.ndarray]]) -> Runs:
        hashes = np.concatenate([x for _, x in found])
        order = np.argsort(hashes, kind="stable")
        return Runs(bits_of(hashes), hashes[order], np.repeat([n for n, _ in found], [len(x) for _, x in found])[order],
                    np.concatenate([np.arange(len(x)) for _, x in found])[order])

    def _places(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Item, a word inside the passage, and where the item would begin, for every run that is also an item's.

        A change touches at most two pairs of neighbouring words.  Places around
        which fewer pairs belong to any item than must be left are no passages.
        """
        for length, hashes in runs(words, max(self.runs, default=0)):
            if length == 2:
                pairs = np.concatenate([[0], np.cumsum(among(hashes, self.pairs)), [0]])
                pairs[-1] = pairs[-2]
            if length not in self.runs:
                continue
            by = self.runs[length]
            at = np.flatnonzero(among(hashes, by.table))
            first, last = (np.searchsorted(by.hashes, hashes[at], side) for side in ("left", "right"))
            at, first, count = (x[last > first] for x in (at, first, last - first))
            parts = np.cumsum(count) // PLACES_AT_ONCE
            for part in np.unique(parts):
                inside, begin, n = (x[parts == part] for x in (at, first, count))
                rank = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                item, inside = by.items[rank], np.repeat(inside, n)
                start = inside - by.offsets[rank]
                low = np.maximum(start - self.allowed[item], 0)
                high = np.minimum(start + self.lengths[item] + self.allowed[item], len(words))
                likely = pairs[high] - pairs[low] >= self.lengths[item] - 1 - 2 * self.allowed[item]
                yield item[likely], inside[likely], start[likely]

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, object, int, int, int]]:
        """(text number, item key, edits, words of the item, first word) of every item found in a text."""
        words, edges = self.hasher.words([plain(text) for text in texts])
        places: dict[tuple[int, int], set[int]] = defaultdict(set)
        for items, inside, starts in self._places(words):
            text = np.searchsorted(edges, inside, "right") - 1
            for n, item, start in zip(text.tolist(), items.tolist(), (starts - edges[text]).tolist()):
                places[n, item].add(start)
        for (text, item), found in sorted(places.items()):
            length, allowed = int(self.lengths[item]), int(self.allowed[item])
            best = None
            for start in sorted(found):
                around = words[edges[text] + max(0, start - allowed):min(edges[text + 1],
                                                                        edges[text] + start + length + allowed)]
                if np.isin(self.items[item], around).sum() >= length - allowed:
                    edits = fewest_edits(self.items[item], around)
                    if edits <= allowed and (best is None or edits < best[0]):
                        best = edits, max(0, start)
                if best and best[0] == 0:
                    break
            if best:
                yield text, self.keys[item], best[0], length, best[1]


def find_passages(docs: DataFrame, id_col: str, text_col: str,
                  benchmark: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    """Benchmark items that occur in the rows of ``docs``.

    An item is found where at most a fifth of its words were replaced, dropped or
    added; case and ASCII punctuation don't matter.  Items with fewer than five
    words are too common to tell and are not searched for.  Returns one row per
    document row and item: ``id``, ``item``, ``edits``, ``item_words`` and
    ``start`` (about which word the passage begins at).  Null texts hold nothing;
    benchmark items that repeat are each reported.

    Every such passage shares a short run of unchanged words with its item.  All
    runs of the items are looked up in the texts, so none is missed; the edit
    distance then decides.  The items are the query: they are passed to the tasks
    in blocks of ``BLOCK_WORDS`` words, one pass over ``docs`` for each block.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(item_text_col).cast("binary").alias("text"),
        word_count(F.col(item_text_col)).alias("words"))
    blocks = max(1, math.ceil((items.agg(F.sum("words")).first()[0] or 0) / BLOCK_WORDS))
    rows = id_and_text(docs, id_col, text_col)
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, "
              "edits int, item_words int, start int")
    found = None
    for block in range(blocks):
        index = BenchmarkIndex([(r["item"], bytes(r["text"])) for r in items.where(
            F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").collect()])
        part = rows.mapInArrow(_search_with(index), schema)
        found = part if found is None else found.union(part)
    return found


def _search_with(index: BenchmarkIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches):
            for first, chunk in chunks(texts, CHUNK_BYTES) if index.keys else ():
                if found := list(index.search(chunk)):
                    text, item, edits, size, start = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([first + t for t in text])), pa.array(item, pa.array(index.keys).type),
                         *(pa.array(x, pa.int32()) for x in (edits, size, start))],
                        ["id", "item", "edits", "item_words", "start"])

    return run
