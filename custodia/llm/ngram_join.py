"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams.

Every document is the set of its shingles, sorted from rare to frequent. Similar
sets share tokens of their prefixes. Rare tokens are indexed one by one. Where a
set has too few of them, its prefix is extended by frequent tokens, of which only
combinations of two are indexed: a common token alone makes no candidates.
Connected candidates form clusters, within which the sets themselves are compared,
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.common import forget, pack_numbers, read, stored, unpack_numbers

WORDS, PERCENT = 4, 85
#: Documents of a token or combination that are paired one by one, and of a cluster that are compared in one block.
RARE, BLOCK = 32, 128
#: Slots of the table that estimates how frequent tokens are; its size doesn't depend on the corpus.
SLOTS, SLICES = 1 << 22, 16

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: A number for each byte; capital letters have those of the small ones.
_LETTERS = np.random.default_rng(9).integers(0, 1 << 64, 256, np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}
#: Texts are hashed together up to this size.
HASHED_BYTES = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    """The first powers of ``base``, remembered for later texts."""
    if len(_POWERS[base]) < n:
        _POWERS[base] = np.multiply.accumulate(np.append(np.uint64(1), np.full(2 * n, base, np.uint64)))
    return _POWERS[base][:n]


def shingles(texts: Iterable[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``words`` words.

    A shorter text is one run, a text without words has none.
    """
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1])
        if size > HASHED_BYTES:
            yield from _shingles(held, words)
            held, size = [], 0
    yield from _shingles(held, words)


def _shingles(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join(texts), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    # A word's hash is a polynomial of its bytes: the difference of two sums, moved to the beginning.
    sums = np.append(np.uint64(0), np.cumsum(_LETTERS[data] * _powers(_BASE, len(data))))
    word = _mixed((sums[end] - sums[start]) * _powers(_INVERSE, len(data))[start] + (end - start).astype(np.uint64))
    runs = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        runs = _mixed(runs * np.uint64(3) + word[k : len(word) - words + 1 + k]) if len(runs) else runs
    until = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
    for first, last in zip([0, *until.tolist()], until.tolist(), strict=False):
        if last - first >= words:
            found = np.sort(runs[first : last - words + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        else:
            short = np.full(min(1, last - first), last - first, np.uint64)
            for k in range(first, last):
                short = _mixed(short * np.uint64(3) + word[k])
            yield short


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b): the smallest id that it is connected with.

    Alternates between linking larger and smaller neighbours to the smallest
    one, until every id is linked with one smallest id only; the number of rounds
    grows with the logarithm of the ids. Each round has many shuffles, for which
    the driver keeps threads, so edges that need none get none.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("a"), F.min("b")).alias("least"))
        if larger:
            return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        own = least.select("a", F.col("least").alias("b"))
        return both.where("b < a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(own).where("a != b").distinct()

    def found(edges: DataFrame) -> DataFrame:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())

    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not found(edges).groupBy("id").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").isEmpty():
        edges = stored(star(star(edges, True), False), "edges")
    return found(edges)


def token_frequencies(counts: DataFrame) -> np.ndarray:
    """How many shingles fall in each slot, from the ``counts`` (slice, counts) of every task."""

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": [group.slice.iloc[0]], "counts": [pack_numbers(sum(map(unpack_numbers, group.counts)))]})

    rows = counts.groupBy("slice").applyInPandas(add, "slice int, counts binary").toPandas().sort_values("slice")
    return np.concatenate([unpack_numbers(x) for x in rows.counts]) if len(rows) else np.zeros(SLOTS, np.uint64)


def set_key(tokens: np.ndarray) -> int:
    """A hash that equal sets share."""
    return int(np.array(int(np.bitwise_xor.reduce(_mixed(tokens + np.uint64(1)))) ^ len(tokens), np.uint64).view(np.int64)) if len(tokens) else 0


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of ``sets`` are similar, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros((len(sets), len(sets)), np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    keep = count[number] > 1
    column, owner = np.unique(number[keep], return_inverse=True)[1], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 1 << 14):
        a, b = np.searchsorted(column, (first, first + (1 << 14)))
        has = np.zeros((len(sets), 1 << 14), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += (has @ has.T).astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def index_keys(tokens: np.ndarray, rare: int, percent: int) -> tuple[np.ndarray, int]:
    """(keys, k) of a set: a similar set has at least the smaller k of both in common with it.

    ``tokens`` go from rare to frequent, the first ``rare`` of them being keys
    themselves. The others are dealt into classes, and two of the same class are a
    key. Losing a token costs a class at most one of the tokens beyond its first, so
    a prefix with one more of these than a similar set may lack keeps a pair.
    """
    needed = lambda n: -(-percent * n // 100)  # tokens of a set of n that a similar one has
    apart = len(tokens) - needed(len(tokens))
    if rare > apart:
        k = min(1 + apart // 2, rare - apart)
        return tokens[: apart + k], k
    # The number of classes follows from the smaller set's size, so a set is also prepared for smaller ones.
    level = lambda n: max(0, ((n - needed(n)) // 2).bit_length() - 1)
    keys, frequent = [tokens[:rare]], tokens[rare:]
    for bits in range(level(needed(len(tokens))), level(len(tokens)) + 1):
        group = _mixed(frequent) & np.uint64((1 << bits) - 1)
        beyond = np.ones(len(group), np.int64)
        beyond[np.unique(group, return_index=True)[1]] = 0
        until = np.searchsorted(np.cumsum(beyond), apart + 1 - rare) + 1
        order = np.argsort(group[:until], kind="stable")
        token, group, step = frequent[order], group[order], 1
        while (same := group[step:] == group[:-step]).any():
            keys.append(_mixed(token[:-step][same] * np.uint64(3) + token[step:][same]))
            step += 1
    return np.unique(np.concatenate(keys)), 1


def _candidates(docs: DataFrame, frequencies: np.ndarray, words: int, percent: int) -> DataFrame:
    """Edges (a, b) between the keys of sets that connect all sets of ``docs`` (text) that may be similar."""
    frequency = docs.sparkSession.sparkContext.broadcast(frequencies)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each set's index keys, once from this task."""
        seen: set[int] = set()
        for batch in batches:
            tokens, ids, least = [], [], []
            for found in shingles((t.as_py() for t in batch.column("text")), words):
                key = set_key(found)
                if not len(found) or key in seen:
                    continue
                seen.add(key)
                often = frequency.value[(found % np.uint64(SLOTS)).astype(np.int64)]
                keys, k = index_keys(found[np.lexsort((found, often))], int((often <= RARE).sum()), percent)
                tokens.append(keys)
                ids.append(np.full(len(keys), key))
                least.append(np.full(len(keys), k))
            if tokens:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(least), pa.int32())], ["token", "id", "k"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by token and set. Up to RARE documents of it are paired; any further one is tied to the first."""
        token, held, last = None, [], None
        for batch in batches:
            column = batch.column("token").to_numpy()
            # Tokens of a single document pass by, unless they may go on in the next batch.
            again = np.flatnonzero(np.append(column[1:] == column[:-1], True) | np.append(column[:1] == token, column[1:] == column[:-1]))
            out = []
            for t, i, k in zip(column[again].tolist(), batch.column("id").to_numpy()[again].tolist(), batch.column("k").to_numpy()[again].tolist(), strict=True):
                if t != token:
                    token, held, last = t, [], None
                if i == last:  # the same set, from another task
                    continue
                last = i
                if len(held) < RARE:
                    out += [(min(i, j), max(i, j), min(k, l)) for j, l in held]
                elif len(held) == RARE:
                    out += [(held[0][0], j, 0) for j, _ in held[1:]]
                if len(held) >= RARE:
                    out.append((held[0][0], i, 0))
                if len(held) <= RARE:
                    held.append((i, k))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out, strict=True)) or [[]] * 3, (pa.int64(), pa.int64(), pa.int32()), strict=True)], ["a", "b", "k"])

    rows = docs.select("text").mapInArrow(prefixes, "token long, id long, k int").repartition("token").sortWithinPartitions("token", "id")
    return rows.mapInArrow(pairs, "a long, b long, k int").groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("k").alias("k")).where("shared >= k").select("a", "b")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked if their shingle sets have at least ``percent`` per
    cent of their union in common; component_id is the smallest id that links
    lead to. ``percent`` must be over 50. Texts without words, null ones included, have no shingles and no
    links. Rows without an id are alone and have no component. Of repeated ids
    all rows share the component.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and hash of every set; at the end, in rows of their own, how often the task met the tokens of each slot."""
        forget()
        names, slots = ["id", "n", "key", "slice", "counts"], np.zeros(SLOTS, np.int64)
        for batch in batches:
            found = list(shingles((t.as_py() for t in batch.column("text")), words))
            if found:
                slots += np.bincount((np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
            none = pa.nulls(len(found))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(f) for f in found], pa.int64()), pa.array(map(set_key, found), pa.int64()), none.cast(pa.int32()), none.cast(pa.binary())], names)
        none = pa.nulls(SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(SLICES), pa.int32()), pa.array([pack_numbers(s) for s in np.split(slots, SLICES)], pa.binary())], names)

    if not 50 < percent <= 100:
        raise ValueError(f"percent must be over 50 and at most 100: {percent}")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = stored(docs.mapInArrow(measure, "id long, n long, key long, slice int, counts binary"), "shingle-sets")
    frequencies, measured = token_frequencies(measured.where("slice is not null").select("slice", "counts")), measured.where("slice is null").select("id", "n", "key")
    # Sets are compared once; the first document that has one stands for it.
    equal = measured.where("n > 0 and id is not null").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = measured.join(equal.where("copies > 1"), "key").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    connected = components(_candidates(docs.where("id is not null"), frequencies, words, percent)).withColumnRenamed("component", "cluster")
    clusters = stored(connected.join(equal, connected["id"] == equal["key"]).select(F.col("first").alias("id"), "cluster"), "clusters")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingles((t.as_py() for t in batch.column("text")), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("block"), batch.column("id"), sets], ["cluster", "block", "id", "tokens"])

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    dealt = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK)))
    members = stored(docs.join(dealt.select("id", "cluster", "block").hint("merge"), "id").mapInArrow(gather, "cluster long, block long, id long, tokens binary"), "members")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """The components of a block, or of a block and its visitors: each document linked with the first of its own."""
        group = group.sort_values("id")
        similar = linked([np.frombuffer(t, np.uint64) for t in group.tokens], percent)
        first, before = np.arange(len(group)), None
        while before is None or (first != before).any():
            before, first = first, np.minimum(first, np.where(similar, first, len(group)).min(axis=1))
        ids = group.id.to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(len(group))].drop_duplicates()

    within = members.groupBy("cluster", "block").applyInPandas(compare, "a long, b long")
    links = stored(within.unionByName(copies), "links")
    found = components(links)
    # Clusters of several blocks: whatever is outside a cluster's largest component so far visits every other block.
    wide = members.join(sizes.where(F.col("size") > BLOCK).select("cluster"), "cluster").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    wide = stored(wide, "wide-clusters")
    largest = wide.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    visiting = wide.join(largest, "cluster").where("component != largest").withColumn("visit", F.col("block"))
    meetings = visiting.select("cluster", "visit").distinct().join(wide.select("cluster", "block").distinct(), "cluster")
    hosts = wide.join(meetings, ["cluster", "block"]).select("cluster", "block", "visit", "id", "tokens")
    guests = visiting.drop("block").join(meetings, ["cluster", "visit"]).where("block != visit").select("cluster", "block", "visit", "id", "tokens")
    across = hosts.where("block != visit").unionByName(guests).groupBy("cluster", "block", "visit").applyInPandas(compare, "a long, b long")
    found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(across))
    ids = measured.join(found, "id", "left").select("id", "n", F.coalesce("component", "id").alias("component_id"))
    return ids.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by links of at least 85 per cent common four-word shingles."""
    return similar_documents(read(spark, data_dir, "documents"))
