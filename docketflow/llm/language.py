"""Language identification by words, backing off to ever shorter character n-grams.

A word known from the labelled texts scores its log frequency in each language.  An
unseen word scores by the longest of its character n-grams that are known.  The
language with the highest sum over a whole text wins.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.sampling import about
from docketflow.session import cut_lineage

UNKNOWN = "und"
#: Labelled texts that a model is fitted on, at most (about; all if there are fewer).
SAMPLE = 20_000
#: Words and n-grams that a model keeps, at most: all that occur often enough.
FEATURES = 400_000
LONGEST = 5
#: Scores that a task keeps for words met before.
_REMEMBERED = 1 << 20
_WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str, n: int) -> list[str]:
    padded = f"<{word}>"
    return [f"{n}{padded[i:i + n]}" for i in range(len(padded) - n + 1)]


def _count(batches):
    """(lang, feature, n): words under their own text, n-grams under their length and text."""
    words: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
    for lang, seen in words.items():
        found = Counter(seen)
        for word, n in seen.items():
            for size in range(1, LONGEST + 1):
                for gram in _grams(word, size):
                    found[gram] += n
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(list(found)), pa.array(list(found.values()), pa.int64())],
                                         ["lang", "feature", "n"])


class Model:
    """Languages, and each known feature's log frequency in each of them."""

    def __init__(self, counts: pa.Table):
        self.langs = sorted(counts["lang"].unique().to_pylist())
        features = counts["feature"].combine_chunks().dictionary_encode() if len(counts) else pa.array([], pa.string()).dictionary_encode()
        self.row: dict[str, int] = {f: i for i, f in enumerate(features.dictionary.to_pylist())}
        table = np.zeros((len(self.row), len(self.langs)))
        column = np.array([self.langs.index(lang) for lang in counts["lang"].to_pylist()], int)
        np.add.at(table, (features.indices.to_numpy(), column), counts["n"].to_numpy())
        kind = np.array([int(f[0]) if f[0].isdigit() else 0 for f in self.row])
        for k in range(LONGEST + 1):
            rows = kind == k
            table[rows] = np.log((table[rows] + 0.5) / (table[rows].sum(0) + 0.5 * max(1, rows.sum())))
        self.table = table


class _Scores(dict):
    """Rows of log frequencies by word; an unseen word's row is made when it is first met."""

    def __init__(self, model: Model):
        super().__init__()
        self.model, self.size = model, len(model.table)
        self.table = np.concatenate([model.table, np.zeros((1 << 14, len(model.langs)))])

    def __missing__(self, word: str) -> int:
        row = self.model.row.get(word)
        if row is None:
            row = self.size
            if row == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[row] = 0
            for n in range(min(LONGEST, len(word) + 2), 0, -1):
                if known := [r for g in _grams(word, n) if (r := self.model.row.get(g)) is not None]:
                    self.table[row] = self.model.table[known].mean(0)
                    break
            self.size += 1
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall(text.lower()) if text else []
        if not words or not self.model.langs:
            return UNKNOWN, 0.0
        if len(self) > _REMEMBERED:
            self.clear()
            self.size = len(self.model.table)
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.table[rows].sum(0)
        best = int(total.argmax())
        return self.model.langs[best], float(1 / np.exp(total - total[best]).sum())


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from the rows of ``labelled`` (text, lang) in which neither is null."""
    rows = about(labelled.select("lang", "text").dropna(), sample, "text")
    counts = cut_lineage(rows.mapInArrow(_count, "lang string, feature string, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")))
    # counts above 100,000 are told apart no further here: there are few
    total, least = 0, 1
    for r in counts.groupBy(F.least("n", F.lit(100_000)).alias("times")).count().orderBy(F.desc("times")).collect():
        total += r["count"]
        if total > FEATURES:
            least = r.times + 1
            break
    return Model(counts.where(F.col("n") >= least).toArrow())


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(row, lang_pred, score): each row of ``docs`` as a struct, with its language.

    Only the column ``text`` is looked at.  A text that is null or has no letters is
    ``und`` with score 0, as is every text if nothing was learned; equal scores go to the first
    language in alphabetical order.  ``score`` is the winner's share of the likelihood.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scores = _Scores(shared.value)
        for batch in batches:
            found = [scores.predict(text.as_py()) for text in batch.column(0).field("text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             ["row", "lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
