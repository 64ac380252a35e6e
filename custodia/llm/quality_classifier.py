"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded, a gated attention
network weighs the passages, and the weighted sum of their encodings gives the
document's score. Only documents carry labels; which passages matter is learned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.common import forget, read

PASSAGE_BYTES = 512
#: Labelled documents that a model is fitted on at most; the sample is drawn by a hash of the id.
TRAINING_DOCUMENTS = 8000
HIDDEN = 24
ATTENTION = 12
STEPS = 400
REJECT_BELOW = 0.7

#: Bytes by kind of character: the second byte of accented letters tells upper from lower case.
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" ", b"\n\r\t", b".", b",", b"!?", b"'\"-()", b":;", b"|/\\", range(0x80, 0xA0), range(0xA0, 0xC0), range(0xC0, 0x100)), 1):
    _KINDS[list(_bytes)] = _kind
N_KINDS = 15
FEATURES = N_KINDS * N_KINDS + 3


def encode_passages(text: str | None) -> np.ndarray:
    """One row for each passage: shares of neighbouring kinds of characters, repetition, and length.

    Passages are equal cuts of the whole text of about ``PASSAGE_BYTES``; an
    empty or null text has a single empty passage.
    """
    data = (text or "").encode()
    n = max(1, round(len(data) / PASSAGE_BYTES))
    out = np.zeros((n, FEATURES), np.float32)
    if not data:
        return out
    kinds = _KINDS[np.frombuffer(data, np.uint8)].astype(np.int64)
    edges = np.arange(n + 1) * len(data) // n
    passage = np.repeat(np.arange(n), np.diff(edges))
    pairs = passage[1:] * (N_KINDS * N_KINDS) + kinds[:-1] * N_KINDS + kinds[1:]
    out[:, : N_KINDS * N_KINDS] = np.bincount(pairs, minlength=n * N_KINDS * N_KINDS).reshape(n, -1) / np.diff(edges)[:, None]
    for i in range(n):
        part = data[edges[i] : edges[i + 1]]
        out[i, -3] = len(zlib.compress(part, 1)) / (len(part) + 40)
        # How much of the passage the text before it already says.
        seen = zlib.compressobj(1, zdict=data[max(0, edges[i] - 4096) : edges[i]]) if i else None
        out[i, -2] = len(seen.compress(part) + seen.flush()) / (len(part) + 40) if seen else out[i, -3]
    out[:, -1] = np.log1p(len(data)) / 10
    return out


@dataclass
class Model:
    """Scale of the features and weights of the encoder, the attention and the output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def scores(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (passages - self.mean) * self.scale, starts)["score"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """``starts``: the first passage of each document."""
    bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = np.exp(np.clip((t * g) @ w["attend"], -30, 30))
    a = e / np.add.reduceat(e, starts)[bag]
    z = np.add.reduceat(h * a[:, None], starts)
    score = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out_bias"], -30, 30)))
    return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "score": score}


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    f = _forward(w, x, starts)
    d_logit = (f["score"] - labels) / len(labels)
    d_z = d_logit[:, None] * w["out"]
    d_a = np.einsum("ij,ij->i", f["h"], d_z[f["bag"]])
    d_e = f["a"] * (d_a - np.add.reduceat(f["a"] * d_a, starts)[f["bag"]])
    d_tg = d_e[:, None] * w["attend"]
    d_t, d_g = d_tg * f["g"] * (1 - f["t"] ** 2), d_tg * f["t"] * f["g"] * (1 - f["g"])
    d_h = (d_z[f["bag"]] * f["a"][:, None] + d_t @ w["look"].T + d_g @ w["gate"].T) * (1 - f["h"] ** 2)
    return {
        "encode": x.T @ d_h, "encode_bias": d_h.sum(0), "look": f["h"].T @ d_t, "gate": f["h"].T @ d_g,
        "attend": (f["t"] * f["g"]).T @ d_e, "out": f["z"].T @ d_logit, "out_bias": d_logit.sum(keepdims=True),
    }


def fit(passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> Model:
    """Fit by Adam on batches of documents, with weight decay. Without documents every score is 0.5."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "look": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "attend": (ATTENTION,), "out": (HIDDEN,), "out_bias": (1,)}
    if not len(labels):
        return Model(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), {k: np.zeros(s, np.float32) for k, s in shapes.items()})
    w = {k: (rng.normal(size=s) * (s[0] ** -0.5 if "bias" not in k else 0)).astype(np.float32) for k, s in shapes.items()}
    mean, scale = passages.mean(0), 1 / np.maximum(passages.std(0), 0.01)
    x, ends = (passages - mean) * scale, np.append(starts[1:], len(passages))
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        docs = np.sort(rng.permutation(len(labels))[:512])
        sizes = ends[docs] - starts[docs]
        at = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        rows = np.repeat(starts[docs] - at, sizes) + np.arange(sizes.sum())
        for k, g in _gradients(w, x[rows], at, labels[docs]).items():
            g = g + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] = w[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return Model(mean, scale, {k: v.astype(np.float32) for k, v in w.items()})


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on at most ``limit`` labelled documents; ``labels`` has doc_id and quality (0 or 1).

    Rows without a label take no part. Executors encode the passages; only
    their features reach the process that fits the model.
    """
    sample = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
    sample = sample.orderBy(F.xxhash64("id"), "id", "label").limit(limit)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            features = [encode_passages(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(features, pa.binary())], ["id", "label", "features"])

    labelled = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id").select("id", "label", "text")
    rows = labelled.mapInArrow(encode, "id long, label int, features binary").toPandas().sort_values(["id", "label"])
    passages = [np.frombuffer(x, np.float16).reshape(-1, FEATURES) for x in rows.features]
    starts = np.cumsum([0] + [len(x) for x in passages])[:-1]
    together = np.concatenate(passages).astype(np.float32) if passages else np.zeros((0, FEATURES), np.float32)
    return fit(together, starts, rows.label.to_numpy(np.float32))


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the model's score of every whole text, from 0 to 1; null and empty texts are scored too.

    A column called ``name`` is replaced; all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(name)
    schema = kept.withColumn(name, F.lit(0.0)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for at in range(0, batch.num_rows, 64):
                bags = [encode_passages(t.as_py()) for t in batch.column(text_col)[at : at + 64]]
                scores[at : at + 64] = shared.value.scores(np.concatenate(bags), np.cumsum([0] + [len(b) for b in bags])[:-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, name])

    return kept.mapInArrow(add, schema)


def held_out(id_col: str = "doc_id"):
    """A quarter of all documents, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from the labels that are not held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read(spark, data_dir, "labels").where(~held_out()))
    scored = score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
