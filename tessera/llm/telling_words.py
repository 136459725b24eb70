"""Words that give a kind of text away, learnt from labelled texts.

One insult makes a text toxic, however long and ordinary the rest is.  Such a
word hardly moves the probability of the whole text, so it is looked for by
itself: a word tells if more of the texts that hold it are of the kind than not,
and if so many of them would hardly be so by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import in_parts, stored
from tessera.llm.resampling import Words, hashes, split_words

#: Marks that do not belong to a word beside them.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”‘’…"
#: Chance that any word at all is wrongly taken for a telling one.
_CHANCE = 0.05


class TellingWords(NamedTuple):
    """Hashes of the words in order, and for each the log odds that a text with it is of the kind."""

    words: np.ndarray
    log_odds: np.ndarray

    def most_telling(self, texts: Words) -> np.ndarray:
        """For each text the log odds by its most telling word; minus infinity without any."""
        most = np.full(len(texts.starts) - 1, -np.inf)
        if len(self.words) and len(texts.index):
            word = _bare(texts.distinct)
            place = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            odds = np.where(self.words[place] == word, self.log_odds[place], -np.inf)[texts.index]
            at = np.flatnonzero(odds > -np.inf)
            np.maximum.at(most, np.searchsorted(texts.starts, at, side="right") - 1, odds[at])
        return most


def _bare(words: pa.Array) -> np.ndarray:
    return hashes(pc.utf8_lower(pc.utf8_trim(words, characters=_MARKS))).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and in how many of the kind, each word is; the row without a word counts all texts."""
    for batch in in_parts(batches, 1 << 22):
        texts = split_words(batch.column("text"))
        of_kind = batch.column("of_kind").to_numpy(zero_copy_only=False).astype(bool)
        names, place = np.unique(_bare(texts.distinct), return_inverse=True)
        row = np.repeat(np.arange(len(of_kind)), np.diff(texts.starts))
        row, word = np.divmod(np.unique(row * len(names) + place[texts.index]), max(1, len(names)))
        n, k = (np.bincount(w, minlength=len(names)) for w in (word, word[of_kind[row]]))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([None, *names.tolist()], pa.int64()), "n": [len(of_kind), *n], "k": [of_kind.sum(), *k]}
        )


def telling_words(texts: DataFrame, share: float) -> TellingWords:
    """The telling words of ``texts`` (text, of_kind: boolean), where a ``share`` of all texts is of the kind."""
    counted = texts.select("text", "of_kind").mapInArrow(_count, "word long, n long, k long")
    counts = stored(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("k").alias("k")), "word-counts")
    total = counts.where("word is null").first()
    if total is None or not 0 < total["k"] < total["n"] or not 0 < share < 1:
        return TellingWords(np.zeros(0, np.int64), np.zeros(0))
    expected = total["k"] / total["n"]
    # Bound of the binomial tail: how unlikely k of n texts are where the word has nothing to do with the kind.
    part = lambda x, p: F.when(x > 0, x * F.log(x / (F.col("n") * p))).otherwise(0.0)
    surprise = part(F.col("k"), expected) + part(F.col("n") - F.col("k"), 1 - expected)
    odds = (
        F.log((F.col("k") + 0.5) / (F.col("n") - F.col("k") + 0.5))
        + math.log((total["n"] - total["k"]) / total["k"])
        + math.log(share / (1 - share))
    )
    told = counts.where("word is not null").select("word", odds.alias("odds"), surprise.alias("surprise"))
    found = told.where((F.col("odds") > 0) & (F.col("surprise") > math.log(counts.count() / _CHANCE))).orderBy("word").collect()
    return TellingWords(np.array([r["word"] for r in found], np.int64), np.array([r["odds"] for r in found], float))
