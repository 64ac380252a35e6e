"""Alignment of two tokenizers' tokens over the same texts.

Where a token of either tokenizer ends, the text can be cut: both halves align
on their own. Texts are first cut before the space that begins a word, then each
distinct word is divided at a common end near its middle, and so on, until no
half has one; what is left is a smallest group of tokens that cover the same
bytes. Corpus-wide counts tell which tokens of the second vocabulary usually
stand for a token of the first.
"""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.common import pack_numbers, read, stored, unpack_numbers, vocabulary_path

#: Characters of text whose links are counted together, and texts at most.
BLOCK_CHARS, BLOCK_TEXTS = 6 << 20, 100_000
#: How byte-level vocabularies split texts before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A word with the white space before it. The next begins at a space after another character, where tokens of both kinds end.
_WORD = re.compile(r" \s*\S+(?:(?! )\s+\S*)*(?:\s+\Z)?|\s+")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the others in order from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, encoding texts that begin with a space, and what their tokens spell.

    The ids of the byte-level vocabulary follow the order of its merges, so its
    tokens' bytes and ids are all that encoding takes.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        alphabet, vocabulary = byte_alphabet(), json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in vocabulary.items() if alphabet.keys() >= set(token) and not token.startswith("<|")}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = {i: len(token) for token, i in ranks.items()}
        piece = self.b.id_to_piece
        self.b_bytes = [bytes([int(piece(i)[3:-1], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        return zip(map(self.a.encode_ordinary, texts), self.b.encode([t[1:] for t in texts], num_threads=1), strict=True)


def outward(middle: int, first: int, last: int) -> Iterator[int]:
    """Numbers from ``first`` to ``last``, those near ``middle`` first."""
    yield middle
    for step in range(1, max(middle - first, last - middle) + 1):
        if middle - step >= first:
            yield middle - step
        if middle + step <= last:
            yield middle + step


def common_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Smallest groups (first and last+1 token of either side) of tokens that end at ``a`` and ``b``; the last ends are equal."""
    groups, left = [], [(0, len(a), 0, len(b))]
    while left:
        a0, a1, b0, b1 = left.pop()
        if a1 - a0 == 1 or b1 - b0 == 1:
            groups.append((a0, a1, b0, b1))
            continue
        for k in outward((a0 + a1) // 2 - 1, a0, a1 - 2):
            at = bisect_left(b, a[k], b0, b1 - 1)
            if at < b1 - 1 and b[at] == a[k]:
                left += [(k + 1, a1, at + 1, b1), (a0, k + 1, b0, at + 1)]
                break
        else:
            groups.append((a0, a1, b0, b1))
    return groups


def overlaps(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of tokens that end at ``a`` and ``b`` and whose bytes overlap; the last ends are equal."""
    found, i, j = [], 0, 0
    while i < len(a):
        found.append((i, j))
        step = a[i] - b[j]
        i, j = i + (step <= 0), j + (step >= 0)
    return found


class Words(dict):
    """Numbers of the distinct words of a block."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Pattern:
    """What words have in common whose tokens have the same lengths: where they group and overlap."""

    def __init__(self, a_sizes: tuple[int, ...], b_sizes: tuple[int, ...]):
        a, b = list(accumulate(a_sizes)), list(accumulate(b_sizes))
        groups = common_groups(a, b) if a and a[-1] == b[-1] else []
        self.overlaps = overlaps(a, b) if groups else []
        self.counts = len(a), len(b), len(groups)
        self.order = [*(k for a0, a1, b0, b1 in groups for k in (*range(a0, a1), *range(len(a) + b0, len(a) + b1)))]
        self.text = ";".join(f"{','.join(['%d'] * (a1 - a0))}|{','.join(['%d'] * (b1 - b0))}" for a0, a1, b0, b1 in groups)


class AlignedWords:
    """For each of ``words`` its groups as text, counts of tokens of either side and of groups (0 if they don't spell it), and its links, by number of the pair."""

    def __init__(self, words: list[str], tokenizers: TokenizerPair):
        self.groups: list[bytes] = []
        self.pairs: dict[int, int] = {}
        counts, linked, until, patterns = [], [], [], {}
        pairs, a_sizes, b_bytes = self.pairs, tokenizers.a_sizes, tokenizers.b_bytes
        for word, (a, b) in zip(words, tokenizers.encode(words), strict=True):
            spelled = [b_bytes[i] for i in b]
            shape = tuple([a_sizes[i] for i in a]), tuple(map(len, spelled)) if b"".join(spelled) == word.encode() else ()
            pattern = patterns.get(shape) or patterns.setdefault(shape, Pattern(*shape) if shape[1] else Pattern((), ()))
            linked += [pairs.setdefault(a[i] << 32 | b[j], len(pairs)) for i, j in pattern.overlaps]
            tokens = a + b
            self.groups.append((pattern.text % tuple([tokens[k] for k in pattern.order])).encode())
            counts.append(pattern.counts)
            until.append(len(linked))
        self.counts, self.linked, self.until = np.array(counts, np.int64).reshape(-1, 3), np.array(linked, np.int64), np.array([0, *until])

    def links(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that are linked in a text, and how often."""
        sizes = self.until[stream + 1] - self.until[stream]
        ends = np.cumsum(sizes)
        at = np.repeat(self.until[stream] - ends + sizes, sizes) + np.arange(sizes.sum())
        return np.unique(self.linked[at], return_counts=True)


def align(docs: DataFrame, byte_level_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links of every whole text, with a space before it.

    Returns id_col, n_a, n_b, n_groups, n_links, groups_sha256, and over the
    links n_best and count_sum. A link is a pair of tokens, one of either
    tokenizer, whose bytes overlap; its count is the number of rows of ``docs``
    that have its two ids linked. n_best counts the links whose count no other
    partner of their first id exceeds. ``groups_sha256`` is that of
    ``a1,a2|b1;a3|b2``. A text that is null or empty, or that either
    tokenizer's tokens don't spell, has zeros and ''. Each row counts on its
    own, also when ids repeat or are null. Other columns are not used.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    id_type = docs.schema[id_col].dataType.simpleString()
    per_text = ["n_a", "n_b", "n_groups", "n_links"]

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block of texts: what is known of them, their links by number of the pair, and in how many texts each pair is linked."""
        tokenizers, part, block = TokenizerPair(*files.value), TaskContext.get().partitionId() << 32, 0

        def noted(ids: list[pa.Array], streams: list[np.ndarray], words: Words) -> pa.RecordBatch:
            aligned = AlignedWords(list(words), tokenizers)
            known, digests, links = np.zeros((len(streams), len(per_text)), np.int64), [], []
            for row, stream in enumerate(streams):
                counts = aligned.counts[stream]
                spelled = len(stream) > 0 and counts[:, 2].min() > 0
                links.append(aligned.links(stream if spelled else stream[:0]))
                digests.append(hashlib.sha256(b";".join(map(aligned.groups.__getitem__, stream.tolist()))).hexdigest() if spelled else "")
                if spelled:
                    known[row] = *counts.sum(0), links[-1][1].sum()
            pair, times = (np.concatenate([x[k] for x in links]) for k in (0, 1))
            texts = np.bincount(pair, minlength=len(aligned.pairs))
            row = [part + block, pa.concat_arrays(ids), digests, pack_numbers(known), pack_numbers(np.concatenate([[len(p) for p, _ in links], pair, times]).astype(np.int64)), list(aligned.pairs), texts]
            lists = {1: ids[0].type, 2: pa.string(), 5: pa.int64(), 6: pa.int64()}
            arrays = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v, lists[k])) if k in lists else pa.array([v]) for k, v in enumerate(row)]
            return pa.RecordBatch.from_arrays(arrays, ["block", "ids", "digests", "known", "links", "pairs", "texts"])

        ids, streams, words, chars = [], [], Words(), 0
        for batch in batches:
            for at in range(batch.num_rows):
                text = batch.column(1)[at].as_py()
                streams.append(np.array([words[w] for w in _WORD.findall(f" {text}")] if text else [], np.int64))
                ids.append(batch.column(0).slice(at, 1))
                chars += len(text or "")
                if chars >= BLOCK_CHARS or len(ids) >= BLOCK_TEXTS:
                    yield noted(ids, streams, words)
                    ids, streams, words, chars, block = [], [], Words(), 0, block + 1
        if ids:
            yield noted(ids, streams, words)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up each text's links by the counts of their pairs."""
        for batch in batches:
            for row in range(batch.num_rows):
                known, links = (unpack_numbers(batch.column(c)[row].as_py()).view(np.int64) for c in ("known", "links"))
                known, digests = known.reshape(-1, 4), batch.column("digests")[row].values
                sizes, pair, times = np.split(links, [len(known), (len(links) + len(known)) // 2])
                counted = batch.column("counts")[row]
                count = np.abs(counted.values.to_numpy()) if counted.is_valid else np.zeros(0, np.int64)
                best = counted.values.to_numpy() > 0 if counted.is_valid else count
                text = np.repeat(np.arange(len(known)), sizes)
                sums = [np.zeros(len(known), np.int64) for _ in range(2)]
                np.add.at(sums[0], text, times * best[pair])
                np.add.at(sums[1], text, times * count[pair])
                yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, *map(pa.array, (*known.T.copy(), *sums)), digests], [id_col, *per_text, "n_best", "count_sum", "groups_sha256"])

    schema = f"block long, ids array<{id_type}>, digests array<string>, known binary, links binary, pairs array<long>, texts array<long>"
    blocks = stored(docs.select(id_col, text_col).mapInArrow(note, schema), "token-links")
    seen = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "texts")).alias("no", "p")).select("block", "no", "p.pairs", "p.texts")
    totals = seen.groupBy("pairs").agg(F.sum("texts").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    best = totals.groupBy("a").agg(F.max("count").alias("highest"))
    # The sign says whether a pair is its first id's best.
    signed = totals.join(best, "a").select("pairs", F.when(F.col("count") == F.col("highest"), F.col("count")).otherwise(-F.col("count")).alias("count"))
    counts = seen.join(signed, "pairs").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("no", "count"))).alias("c")).select("block", F.col("c.count").alias("counts"))
    weighed = blocks.drop("pairs", "texts").join(counts, "block", "left")
    return weighed.mapInArrow(weigh, f"`{id_col}` {id_type}, {', '.join(f'{c} long' for c in (*per_text, 'n_best', 'count_sum'))}, groups_sha256 string")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level tokens of all documents with their sentence pieces."""
    return align(read(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json", tokenizer_dir), vocabulary_path("piece_bpe_32k.model", tokenizer_dir))
