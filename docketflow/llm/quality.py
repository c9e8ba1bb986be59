"""Text quality from random-indexing word vectors and a small network.

Every word has a fixed random index vector, drawn from its hash.  A word's vector is the mean of the
index vectors around each of its occurrences, itself included, so words used alike get similar
vectors.  A document is the mean of its words' vectors.  A network with two layers turns that into a
probability, which a temperature fitted on labelled texts kept apart makes honest.

Words that few labelled texts hold share the vector of their shape (capitals, capitalised, small letters
and so on), and a word that repeats the one before it counts as one word of its own, whatever it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from docketflow.llm.sampling import about
from docketflow.session import cut_lineage

#: Labelled texts that a model is fitted on, at most (about; all if there are fewer).
SAMPLE = 20_000
#: Words with a vector of their own, at most: those that most labelled texts hold, at least ``TEXTS`` of them.
WORDS = 50_000
TEXTS = 10
SIZE = 64
#: Words on either side that shape a word's vector.
WINDOW = 2
HIDDEN = 32
_STEPS, _RATE, _DECAY = 600, 0.01, 1e-4
#: Characters of a text that are cut into words at a time, and words that a task remembers.
_PIECE = 1 << 20
_REMEMBERED = 1 << 20
_WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
_AGAIN = "again again"  # no word holds a space


def _words(text: str | None) -> Iterator[list[str]]:
    """The words, numbers and signs of a text in order, in lists of bounded size."""
    text, at = text or "", 0
    while at < len(text):
        end = len(text)
        if end - at > _PIECE:
            end = text.rfind(" ", at, at + _PIECE) + 1 or at + _PIECE
        yield _WORD.findall(text, at, end)
        at = end


def _shape(word: str) -> str:
    if not word[0].isalpha():
        return " digits" if word[0].isdigit() else " signs"
    return " capitals" if word.isupper() and len(word) > 1 else " capitalised" if word[0].isupper() else " small"


_SHAPES = [" digits", " signs", " capitals", " capitalised", " small", _AGAIN]


def _index_vector(word: str) -> np.ndarray:
    """Eight entries of +1 or -1 among zeros."""
    draw = np.random.default_rng(crc32(word.encode()))
    vector = np.zeros(SIZE, np.float32)
    vector[draw.choice(SIZE, 8, replace=False)] = draw.choice([-1, 1], 8)
    return vector


class _Rows(dict):
    """The row of each word: its own if it is known, else that of its shape."""

    def __init__(self, known: list[str]):
        super().__init__()
        self.known = {w: i for i, w in enumerate(known)}
        self.again = self.known[_AGAIN]
        self.row: list[int] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.row)
        self.row.append(self.known.get(word, self.known[_shape(word)]))
        return number

    def of(self, text: str | None) -> Iterator[np.ndarray]:
        """The rows of a text's words, piece by piece."""
        if len(self) > _REMEMBERED:
            self.clear()
            self.row = []
        last = -1
        for words in _words(text):
            if words:
                number = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
                rows = np.fromiter(map(self.row.__getitem__, number.tolist()), np.int64, len(words))
                rows[number == np.append(last, number[:-1])] = self.again
                last = number[-1]
                yield rows


def _texts_with(batches):
    """(word, n): texts that hold each word."""
    held: dict[str, int] = {}
    for batch in batches:
        for text in batch.column(0):
            for word in {w for words in _words(text.as_py()) for w in words}:
                held[word] = held.get(word, 0) + 1
    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])


def _around(shared):
    """(word row, uses, sum of the index vectors around them) over a task's texts."""

    def run(batches):
        known = shared.value
        rows, index = _Rows(known), np.stack([_index_vector(w) for w in known])
        total, uses = np.zeros((len(known), SIZE)), np.zeros(len(known), np.int64)
        for batch in batches:
            for text in batch.column(0):
                for at in rows.of(text.as_py()):
                    near = np.zeros((len(at) + 2 * WINDOW, SIZE), np.float32)
                    for shift in range(2 * WINDOW + 1):
                        near[shift:shift + len(at)] += index[at]
                    order = np.argsort(at, kind="stable")
                    word, first = np.unique(at[order], return_index=True)
                    total[word] += np.add.reduceat(near[WINDOW:WINDOW + len(at)][order], first, 0)
                    uses[word] += np.diff(np.append(first, len(at)))
        used = np.flatnonzero(uses)
        # the entries are whole and mostly small, which compresses well
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used]), pa.array(list(total[used].astype(np.int64)), pa.list_(pa.int64()))],
                                         ["word", "uses", "total"])

    return run


def _means(words: int):
    """(word row, vector): the mean over all uses of each word that the task holds."""

    def run(batches):
        total, uses = np.zeros((words, SIZE)), np.zeros(words, np.int64)
        for batch in batches:
            word = batch.column(0).to_numpy()
            np.add.at(uses, word, batch.column(1).to_numpy())
            np.add.at(total, word, batch.column(2).flatten().to_numpy().reshape(-1, SIZE))
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used] / uses[used, None]), pa.list_(pa.float64()))], ["word", "vector"])

    return run


class Network:
    """Two layers; ``temperature`` divides the output before it becomes a probability."""

    def __init__(self, size: int):
        draw = np.random.default_rng(1)
        self.weights = [draw.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.mean, self.spread, self.temperature = np.zeros(size), np.ones(size), 1.0

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b, c, d = self.weights
        hidden = np.maximum(x @ a + b, 0)
        return hidden, hidden @ c + d

    def score(self, x: np.ndarray) -> np.ndarray:
        output = self._forward((x - self.mean) / self.spread)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(output, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Adam on the whole sample, by the mean log loss."""
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-6
        x = (x - self.mean) / self.spread
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, _STEPS + 1):
            hidden, output = self._forward(x)
            error = (1 / (1 + np.exp(-np.clip(output, -30, 30))) - y) / len(y)
            back = np.outer(error, self.weights[2]) * (hidden > 0)
            slopes = [x.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            for w, g, m, v in zip(self.weights, slopes, first, second):
                g += _DECAY * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= _RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Choose the temperature that makes labels the network has not seen likeliest."""
        output = self._forward((x - self.mean) / self.spread)[1]
        loss = lambda t: np.logaddexp(0, np.where(y > 0, -output, output) / t).mean()
        self.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))


class Model:
    """Known words, a vector for each, and the network over their means."""

    def __init__(self, known: list[str], vectors: np.ndarray):
        self.known, self.vectors, self.network = known, vectors, Network(SIZE + 1)

    def pooled(self, rows: _Rows, text: str | None) -> np.ndarray:
        """The mean vector of a text's words, and how many there are (as a logarithm)."""
        total, n = np.zeros(SIZE + 1), 0
        for at in rows.of(text):
            total[:SIZE] += self.vectors[at].sum(0)
            n += len(at)
        total /= max(1, n)
        total[SIZE] = np.log1p(n)
        return total


def _pool(shared):
    def run(batches):
        model = shared.value
        rows = _Rows(model.known)
        for batch in batches:
            pooled = [model.pooled(rows, text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(pooled, pa.list_(pa.float64())), *batch.columns[1:]], ["pooled", "label", "apart"])

    return run


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from the rows of ``labelled`` (text, label 0 or 1) whose label is not null.

    One text in five only sets the temperature.  Without any row every text gets the score 0.5.
    """
    context = labelled.sparkSession.sparkContext
    apart = F.pmod(F.xxhash64("text", F.lit("temperature")), F.lit(5)) == 0
    rows = about(labelled.select("text", F.col("label").cast("int").alias("label")).where("label is not null"), sample, "text")
    rows = cut_lineage(rows.withColumn("apart", F.coalesce(apart, F.lit(False))))
    words = (rows.select("text").mapInArrow(_texts_with, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= TEXTS).orderBy(F.desc("n"), "word").limit(WORDS))
    known = _SHAPES + [r.word for r in words.collect()]
    around = rows.select("text").mapInArrow(_around(context.broadcast(known)), "word long, uses long, total array<long>")
    found = around.repartition("word").mapInArrow(_means(len(known)), "word long, vector array<double>").toArrow()
    vectors = np.zeros((len(known), SIZE), np.float32)
    if len(found):
        vectors[found["word"].to_numpy()] = np.stack(found["vector"].to_numpy())
    model = Model(known, vectors)
    seen = rows.mapInArrow(_pool(context.broadcast(model)), "pooled array<double>, label int, apart boolean").toArrow()
    if len(seen):
        x, y = np.array(seen["pooled"].to_pylist()), seen["label"].to_numpy()
        # rows come in no fixed order, and sums depend on it
        order = np.lexsort([*x.T, y])
        x, y, kept = x[order], y[order], seen["apart"].to_numpy()[order]
        learned = ~kept if (~kept).any() else kept
        model.network.fit(x[learned], y[learned])
        if kept.any():
            model.network.calibrate(x[kept], y[kept])
    else:
        model.network.weights[2][:] = 0
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(row, score): each row of ``docs`` as a struct, with the probability that its text is good.

    Only the column ``text`` is looked at.  A null or empty text scores like one without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        rows = _Rows(model.known)
        for batch in batches:
            x = np.array([model.pooled(rows, text.as_py()) for text in batch.column(0).field("text")]).reshape(-1, SIZE + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.network.score(x))], ["row", "score"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("score", DoubleType())]))
