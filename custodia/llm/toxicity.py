"""Toxicity of documents by subword embeddings.

A word is the mean of the vectors of its character n-grams, so a misspelling or
a new ending, never seen before, still shares most of them. Words are averaged
over passages of a few words, and a linear softmax tells toxic passages from others. A
document is toxic if any of its passages is, whatever its length. Vectors and
softmax are learned together, from labels of whole documents only.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.common import read

#: Labelled documents of either label that a model is fitted on at most, and how long they may be.
TRAINING_DOCUMENTS, TRAINING_CHARS = 1500, 8_000
PASSAGE_WORDS = 3
#: Lengths of the character n-grams, and rows of the table that they are hashed to.
GRAMS, BUCKETS = (3, 4, 5), 1 << 18
DIMENSIONS = 4
#: How far the most telling entry moves in one step; fitting ends after so many steps, or at this loss.
STEP_SIZE = {"vectors": 3.0, "weights": 0.05, "bias": 0.05}
STEPS, ENOUGH = 200, 1e-3
#: Different words of the documents that must have a subword; what rarer ones seem to say is chance.
LEAST_WORDS = 10
TOXIC_FROM = 0.7
#: Words whose scores a task remembers at once.
REMEMBERED_WORDS = 300_000

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def subwords(word: str) -> list[int]:
    """Table rows of a word and of its character n-grams; angle brackets mark its ends."""
    data = f"<{word}>"
    grams = [data[at : at + n] for n in GRAMS for at in range(len(data) - n + 1)]
    return [zlib.crc32(g.encode()) % BUCKETS for g in (*grams, data)]


def passage_starts(n_words: int) -> np.ndarray:
    """Where the passages of a text begin: equal cuts of about ``PASSAGE_WORDS`` words."""
    n = max(1, round(n_words / PASSAGE_WORDS))
    return np.arange(n) * n_words // n


def _log_sum(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Logarithm of the summed exponentials of each run of ``x``."""
    top = np.maximum.reduceat(x, starts)
    return top + np.log(np.add.reduceat(np.exp(x - np.repeat(top, np.diff(np.append(starts, len(x))))), starts))


@dataclass
class Model:
    """Vectors of the subwords, and weights and biases of the softmax (columns: other, toxic)."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def subword_scores(self) -> np.ndarray:
        """How much each subword speaks for toxic. Averages are linear, so words can be scored before they are averaged."""
        return self.vectors @ (self.weights[:, 1] - self.weights[:, 0])


@dataclass
class Bags:
    """Documents as runs of passages, these as runs of words, and the distinct words as runs of subwords."""

    subword: np.ndarray
    word_starts: np.ndarray
    word: np.ndarray
    passage_starts: np.ndarray
    document_starts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Bags:
        """Texts without words are left out."""
        numbers: dict[str, int] = {}
        word, passages, documents = [], [], []
        for found in filter(None, map(words_of, texts)):
            documents.append(sum(map(len, passages)))
            passages.append(passage_starts(len(found)) + len(word))
            word += [numbers.setdefault(w, len(numbers)) for w in found]
        rows = [subwords(w) for w in numbers]
        starts = np.cumsum([0, *map(len, rows)])[:-1]
        return cls(np.concatenate([[], *rows]).astype(np.int64), starts, np.array(word, np.int64), np.concatenate([[], *passages]).astype(np.int64), np.array(documents, np.int64))

    def occurrences(self) -> np.ndarray:
        """How many words have each subword, a word counting once for each document."""
        document = np.repeat(np.arange(len(self.document_starts)), np.diff(np.append(self.passage_starts[self.document_starts], len(self.word))))
        word = np.unique(self.word * len(self.document_starts) + document) // len(self.document_starts)
        sizes = np.diff(np.append(self.word_starts, len(self.subword)))
        return np.bincount(self.subword, np.repeat(np.bincount(word, minlength=len(sizes)), sizes), BUCKETS)


def loss_and_gradients(model: Model, bags: Bags, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean logistic loss of the documents, and its slopes."""
    in_word, in_passage, in_document = (
        np.diff(np.append(s, n)) for s, n in ((bags.word_starts, len(bags.subword)), (bags.passage_starts, len(bags.word)), (bags.document_starts, len(bags.passage_starts)))
    )
    word = np.add.reduceat(model.subword_scores()[bags.subword], bags.word_starts) / in_word
    passage = np.add.reduceat(word[bags.word], bags.passage_starts) / in_passage + model.bias[1] - model.bias[0]
    logit = _log_sum(passage, bags.document_starts)
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())  # either label counts half
    slope = (1 / (1 + np.exp(-logit)) - labels) * weight
    # Back from documents to passages, to words, and to subwords.
    of_passage = np.repeat(slope, in_document) * np.exp(passage - np.repeat(logit, in_document))
    of_word = np.bincount(bags.word, np.repeat(of_passage / in_passage, in_passage), len(in_word))
    of_subword = np.bincount(bags.subword, np.repeat(of_word / in_word, in_word), BUCKETS)
    both = np.array([-1.0, 1.0])
    gradients = {
        "vectors": np.outer(of_subword, model.weights @ both),
        "weights": np.outer(of_subword @ model.vectors, both),
        "bias": of_passage.sum() * both,
    }
    return float(weight @ (np.logaddexp(0, logit) - labels * logit)), gradients


def fit(texts: list[str], labels: np.ndarray, steps: int = STEPS, seed: int = 5) -> Model:
    """Fit by descent with momentum on all ``texts`` at once. Without texts of both labels every score is the same."""
    rng = np.random.default_rng(seed)
    model = Model(rng.normal(size=(BUCKETS, DIMENSIONS)) * 0.01, rng.normal(size=(DIMENSIONS, 2)), np.array([6.0, -6.0]))
    worded = np.array([bool(_WORD.search(t)) for t in texts], bool)
    labels = np.asarray(labels, float)[worded]
    if len(set(labels.tolist())) < 2:
        model.vectors[:] = 0
        return model
    bags = Bags.of(texts)
    often = bags.occurrences() >= LEAST_WORDS
    model.vectors[~often] = 0
    moving = {k: np.zeros_like(v) for k, v in vars(model).items()}
    for _ in range(steps):
        loss, slopes = loss_and_gradients(model, bags, labels)
        if loss < ENOUGH:
            break
        slopes["vectors"][~often] = 0
        for name, slope in slopes.items():
            moving[name] = 0.9 * moving[name] + 0.1 * slope / (np.abs(slope).max() + 1e-30)
            getattr(model, name)[...] -= STEP_SIZE[name] * moving[name]
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on labelled documents; ``labels`` has doc_id and toxic (0 or 1).

    At most ``limit`` of either label take part, drawn by a hash of the id, and
    of these only texts of up to ``TRAINING_CHARS`` characters. Rows without a
    label, an id or a text take none.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label")).where("label is not null and id is not null")
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(limit) for k in (0, 1)]
    short = docs.select(F.col("doc_id").alias("id"), "text").where(F.char_length("text") <= TRAINING_CHARS)
    rows = short.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").toPandas().sort_values(["id", "label", "text"])
    return fit(rows.text.tolist(), rows.label.to_numpy(float))


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that a text is toxic.

    Every whole text is scored; null and empty ones get that of a passage
    without words. A column called ``name`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.subword_scores().astype(np.float32), float(model.bias[1] - model.bias[0])))
    kept = docs.drop(name)

    class WordScores(dict):
        def __missing__(self, word: str) -> float:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = value = float(shared.value[0][subwords(word)].mean())
            return value

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bias = WordScores(), shared.value[1]
        for batch in batches:
            logits = np.full(batch.num_rows, bias)
            for row, text in enumerate(batch.column(text_col)):
                found = words_of(text.as_py())
                if found:
                    starts = passage_starts(len(found))
                    sums = np.add.reduceat(np.fromiter(map(known.__getitem__, found), float, len(found)), starts)
                    logits[row] = _log_sum(sums / np.diff(np.append(starts, len(found))) + bias, np.zeros(1, np.int64))[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-logits)))], [*batch.schema.names, name])

    return kept.mapInArrow(add, kept.withColumn(name, F.lit(0.0)).schema)


def held_out(id_col: str = "doc_id"):
    """A third of all documents, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from the labels that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read(spark, data_dir, "labels").where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
