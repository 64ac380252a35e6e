"""Byte-level BPE encoding and decoding of whole corpora.

Texts are split into pre-tokens, which recur all the time. Every task notes its
documents as positions in a list of the distinct pre-tokens it met. The lists
are shuffled by pre-token, so that each distinct one is encoded in one place,
once; the ids return to the noted documents and are put together by position.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.common import read, vocabulary_path

#: The split pattern of the rank files, with white space as Unicode defines it.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Characters of text that share a list of pre-tokens, and that are noted in one row.
BLOCK_CHARS, ROW_CHARS = 16 << 20, 1 << 20
#: Ids that are decoded at a time.
DECODED_IDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file; its size is fixed by the vocabulary."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _packed(values: np.ndarray | bytes) -> bytes:
    """Compressed, numbers with their bytes of equal weight together."""
    data = values if isinstance(values, bytes) else values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _bytes(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(_bytes(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _gathered(values: np.ndarray, ends: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``picked`` of ``values``, one after the other, and where each of them ends."""
    sizes = np.diff(ends, prepend=0)[picked]
    out = np.cumsum(sizes)
    return values[np.repeat(ends[picked] - out, sizes) + np.arange(out[-1] if len(out) else 0)], out


class _Numbering(dict):
    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: columns ``id_col`` and ids array<int>.

    A null or empty text has no ids. Rows are independent: repeated or null ids
    give a result each. Other columns are not used. ``docs`` is read twice, first
    for its pre-tokens and then for their places, and must give the same rows in
    the same order: write a table that is still to be computed first.
    """
    spark = docs.sparkSession
    shared, parts = spark.sparkContext.broadcast(ranks), int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[id_col].dataType.simpleString()
    # numbers and body: a list's pre-tokens or their ids; or the texts' lengths and their pre-tokens by number.
    noted = f"part int, block binary, step int, rows array<{id_type}>, numbers binary, body binary"

    def row(part: int, block: bytes, step: int, rows: pa.Array | None, numbers: bytes, body: bytes, like: pa.DataType) -> pa.RecordBatch:
        ids = pa.array([None], pa.list_(like)) if rows is None else pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([block], pa.binary()), pa.array([step], pa.int32()), ids, pa.array([numbers], pa.binary()), pa.array([body], pa.binary())],
            ["part", "block", "step", "rows", "numbers", "body"],
        )

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return note(batches, False)

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return note(batches, True)

    def note(batches: Iterator[pa.RecordBatch], places: bool) -> Iterator[pa.RecordBatch]:
        """The distinct pre-tokens of each block of texts, or where they stand in the texts."""
        numbering, texts, chars = _Numbering(), [], 0

        def block(like: pa.DataType) -> Iterator[pa.RecordBatch]:
            words = [w.encode() for w in numbering]
            lengths = np.array([len(w) for w in words], np.int64)
            body, part = np.frombuffer(b"".join(words), np.uint8), np.array([zlib.crc32(w) % parts for w in words])
            key = hashlib.blake2b(lengths.tobytes() + body.tobytes(), digest_size=16).digest()
            if places:
                for rows, sizes, stream in texts:
                    yield row(0, key, 1, rows, sizes, stream, like)
                return
            order = np.argsort(part, kind="stable")
            for numbers in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(words) else ():
                picked, _ = _gathered(body, np.cumsum(lengths), numbers)
                yield row(int(part[numbers[0]]), key, 0, None, _packed(np.concatenate([np.diff(numbers, prepend=0), lengths[numbers]])), _packed(picked.tobytes()), like)

        for batch in batches:
            ids, column, at = batch.column(0), batch.column(1), 0
            while at < batch.num_rows:
                first, sizes, streams, size = at, [], [], 0
                while at < batch.num_rows and size < ROW_CHARS:
                    text = column[at].as_py() or ""
                    stream = np.fromiter(map(numbering.__getitem__, PRE_TOKENS.findall(text)), np.int64)
                    sizes.append(len(stream))
                    streams.append(stream)
                    size, at = size + len(text), at + 1
                texts.append((ids[first:at], _packed(np.array(sizes)), _packed(np.concatenate(streams))) if places else None)
                chars += size
                if chars >= BLOCK_CHARS:
                    yield from block(ids.type)
                    numbering, texts, chars = _Numbering(), [], 0
        if texts:
            yield from block(ids.type)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the pre-tokens of each list by their ids."""
        piece, known = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=shared.value, special_tokens={}), {}
        for batch in batches:
            for one in (batch.slice(k, 1) for k in range(batch.num_rows)):
                numbers, body = _numbers(one.column("numbers")[0].as_py()), _bytes(one.column("body")[0].as_py())
                numbers, lengths = np.split(numbers, 2)
                ids, at = [], 0
                for end in np.cumsum(lengths).tolist():
                    word, at = body[at:end], end
                    if word not in known:
                        known[word] = np.array(piece.encode_ordinary(word.decode()), "<u4").tobytes()
                    ids.append(known[word])
                numbers = np.concatenate([numbers, [len(i) // 4 for i in ids]])
                yield row(0, one.column("block")[0].as_py(), 0, None, _packed(numbers), _packed(np.frombuffer(b"".join(ids), "<u4")), one.column("rows").type.value_type)

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block, its ids before its texts."""
        block, lists, ends = None, [], None
        for batch in batches:
            for k in range(batch.num_rows):
                key, step, numbers, body = (batch.column(c)[k].as_py() for c in ("block", "step", "numbers", "body"))
                if key != block:
                    block, lists, ends = key, [], None
                if step == 0:
                    lists.append((*np.split(_numbers(numbers), 2), _numbers(body)))
                    continue
                if ends is None:
                    order = np.concatenate([np.cumsum(n) for n, _, _ in lists]) if lists else np.zeros(0, np.int64)
                    sizes = np.concatenate([s for _, s, _ in lists]) if lists else order
                    ids = np.concatenate([i for _, _, i in lists]).astype(np.int32) if lists else order.astype(np.int32)
                    ids, ends = _gathered(ids, np.cumsum(sizes), np.unique(order, return_index=True)[1])  # equal blocks come twice
                stream = _numbers(body)
                if len(stream) and stream.max() >= len(ends):
                    raise RuntimeError("the pre-tokens of a block have changed since its documents were noted")
                tokens, until = _gathered(ids, ends, stream)
                until = np.append(0, until)[np.append(0, np.cumsum(_numbers(numbers)))]
                yield pa.RecordBatch.from_arrays([batch.column("rows")[k].values, pa.ListArray.from_arrays(pa.array(until, pa.int32()), pa.array(tokens))], [id_col, "ids"])

    docs = docs.select(id_col, text_col)
    words = docs.mapInArrow(words_of, noted).repartition(parts, "part").mapInArrow(encode_words, noted)
    return words.unionByName(docs.mapInArrow(places_of, noted)).repartition("block").sortWithinPartitions("block", "step").mapInArrow(put_together, f"`{id_col}` {id_type}, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add binary ``name``: the bytes of each row's tokens, from the table of token bytes.

    Null or empty ids give no bytes; an unknown id is an error. A column called
    ``name`` is replaced.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(table), np.uint8), np.cumsum([len(t) for t in table])))
    kept = encoded.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, ends = shared.value
        for batch in batches:
            texts = []
            for ids in batch.column(ids_col):
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int64)
                texts.append(b"".join(_gathered(values, ends, ids[at : at + DECODED_IDS])[0].tobytes() for at in range(0, len(ids), DECODED_IDS)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, name])

    return kept.mapInArrow(add, kept.withColumn(name, F.lit(b"")).schema)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and give checksums of both."""
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    decoded = decode(encode(read(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
