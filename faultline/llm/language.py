"""Language identification by words, backing off to character n-grams."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.common import saved

UNDETERMINED = "und"
# Distinct words a task remembers between texts.
REMEMBERED_WORDS = 500_000


def letters_of(word: str) -> str:
    """The word without what isn't a letter at its ends; empty if digits or signs stand between letters."""
    if word.isalpha():
        return word
    start, end = 0, len(word)
    while start < end and not word[start].isalpha():
        start += 1
    while end > start and not word[end - 1].isalpha():
        end -= 1
    core = word[start:end]
    return core if all(c.isalpha() or c in "'’-" for c in core) else ""


def grams_of(word: str, n: int) -> list[str]:
    """The character n-grams of a word with one space on each side."""
    padded = f" {word} " if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    """Costs (negative log10 of the relative frequency) of words and n-grams in each language.

    ``rows`` says in which row of ``costs`` a word or n-gram is; n-grams are
    listed by their length.  What a language lacks costs ``missing`` there.
    """

    languages: list[str]
    words: dict[str, int]
    grams: list[dict[str, int]]
    costs: np.ndarray

    @classmethod
    def fit(cls, counts: Iterable[tuple[str, str, int]], longest: int = 4, missing: float = 7.0) -> LanguageModel:
        """Build the model from (language, word, count)."""
        tables: list[dict[str, Counter]] = [defaultdict(Counter) for _ in range(longest + 1)]
        for language, word, count in counts:
            tables[0][word][language] += count
            for n in range(1, longest + 1):
                for gram in grams_of(word, n):
                    tables[n][gram][language] += count
        languages = sorted({language for seen in tables[0].values() for language in seen})
        costs, rows = [], []
        for table in tables:
            rows.append({key: len(costs) + n for n, key in enumerate(table)})
            seen = np.array([[found[x] for x in languages] for found in table.values()], float).reshape(len(table), len(languages))
            share = seen / np.maximum(seen.sum(axis=0), 1)
            costs.extend(np.minimum(missing, -np.log10(np.maximum(share, 10.0 ** -missing))))
        return cls(languages, rows[0], rows[1:], np.array(costs))

    def rows_of(self, word: str) -> tuple[int, ...]:
        """The rows of which a word's cost is the mean; none if nothing in it was ever seen.

        A known word has its own row.  An unknown one has those of its longest
        n-grams of which any is known.
        """
        core = letters_of(word)
        if core in self.words:
            return (self.words[core],)
        for n in range(len(self.grams), 0, -1):
            table = self.grams[n - 1]
            if found := tuple(table[g] for g in grams_of(core, n) if g in table):
                return found
        return ()

    def predict(self, text: str | None, memory: dict[str, tuple[int, ...]]) -> tuple[str, float]:
        """The language of the cheapest average word, and its probability against the others.

        ``memory`` keeps the rows of words between calls.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        if len(memory) > REMEMBERED_WORDS:
            memory.clear()
        rows, weights = [], []
        for word, count in Counter(text.lower().split()).items():
            found = memory.get(word)
            if found is None:
                found = memory[word] = self.rows_of(word)
            if len(found) == 1:
                rows.append(found[0])
                weights.append(count)
            elif found:
                rows += found
                weights += [count / len(found)] * len(found)
        if not rows:
            return self.languages[0], 1 / len(self.languages)
        mean = np.array(weights) @ self.costs[rows] / sum(weights)
        best = int(mean.argmin())
        return self.languages[best], float(1 / np.sum(10 ** (mean[best] - mean)))


def fit(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, rows_per_language: int = 500,
        words_per_language: int = 10_000, longest: int = 4) -> LanguageModel:
    """Learn a model from labelled rows.

    At most ``rows_per_language`` rows of each language are read, those whose
    hashed ids come first, and the ``words_per_language`` most frequent words of
    each are kept, so the model has a fixed size however many rows there are.
    Rows without a text or label teach nothing.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           F.xxhash64(F.col(id_col)).alias("draw")).where("text is not null and lang is not null")
    in_turn = Window.partitionBy("lang").orderBy("draw")
    last = saved(rows.select("lang", "draw").withColumn("n", F.row_number().over(in_turn))
            .where(F.col("n") <= rows_per_language).groupBy("lang").agg(F.max("draw").alias("last")))
    words = (rows.join(last, "lang").where(F.col("draw") <= F.col("last"))
             .select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).groupBy("lang", "word").count()
             .select("lang", F.regexp_replace("word", r"^[^\p{L}]+|[^\p{L}]+$", "").alias("word"), "count")
             .where(F.col("word").rlike(r"^[\p{L}'’-]+$"))
             .groupBy("lang", "word").agg(F.sum("count").alias("count")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    kept = words.withColumn("n", F.row_number().over(by_count)).where(F.col("n") <= words_per_language).drop("n")
    return LanguageModel.fit(((r["lang"], r["word"], r["count"]) for r in kept.collect()), longest)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a string column, from whole texts.

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no
    letter.  Languages that are equally likely are taken in alphabetical order.
    The score is the probability that one average word of the text gives to the
    language, so it doesn't approach 1 merely because a text is long.
    """
    memory: dict[str, tuple[int, ...]] = {}

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t, memory) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
