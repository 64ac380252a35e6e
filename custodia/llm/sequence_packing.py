"""Packing of tokenised documents into fixed-length training sequences.

``token_pieces`` turns every document into token ids and cuts only those that
exceed a whole sequence. ``pack`` assigns the pieces to as few sequences as it
can with a grouping genetic algorithm: an individual is a set of bins, a
crossover injects whole well-filled bins of one parent into the other, removes
the bins that now hold duplicates and puts the displaced pieces back by best
fit. Pieces are dealt to regions of bounded size; every region evolves on
several islands, and after each epoch the best individual of an island migrates
to the next one. In the end the least filled sequences of neighbouring regions
are packed together, again and again until one region is left.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custodia.llm.common import read, remembered, stored, vocabulary_path

REGION_PIECES = 4000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
#: Regions whose least filled sequences are packed together at once, and how many each gives.
NEIGHBOURS = 16
LEAST_FILLED = 4
#: Words whose ids a Python worker remembers at once.
REMEMBERED_WORDS = 1_500_000


class WordIds(dict):
    """Little-endian 32-bit ids by word; each distinct word is encoded when first met."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids. The tokenizer lower-cases, and no token spans white space."""
        return b"".join(map(self.__getitem__, text.encode().lower().replace(b"\n", b" ").split(b" ")))


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token counts and checksums of every document's pieces.

    A document is its text's ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. Only documents longer than ``capacity`` are cut, into
    full pieces and a rest. Each row of ``docs`` is a document of its own, also
    when ids repeat or are null. Returns id, piece, start, length, ids_crc32.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered(f"ids of words {hash(definition.value)}", lambda: WordIds(definition.value))
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                [id_col, "piece", "start", "length", "ids_crc32"],
            )

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def _best_fit(bins: list[list[int]], items: list[int], sizes: list[int], capacity: int) -> list[list[int]]:
    """Put ``items``, largest first, into the fullest bins that still take them."""
    free = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -sizes[i]):
        at = bisect_left(free, (sizes[item], -1))
        if at == len(free):
            bins.append([item])
            insort(free, (capacity - sizes[item], len(bins) - 1))
        else:
            room, k = free.pop(at)
            bins[k].append(item)
            insort(free, (room - sizes[item], k))
    return bins


def _crossover(into: list[list[int]], other: list[list[int]], sizes: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    filled = sorted(other, key=lambda b: -sum(sizes[i] for i in b))[: max(1, len(other) // 2)]
    injected = [list(b) for b in filled if rng.random() < 0.5]
    taken = {i for b in injected for i in b}
    kept, displaced = injected, []
    for b in into:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    return _best_fit(kept, displaced, sizes, capacity)


def _fitness(bins: list[list[int]], sizes: list[int], capacity: int) -> tuple[int, float]:
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def evolve(
    sizes: list[int], capacity: int, elites: list[list[list[int]]], seed: int, generations: int = GENERATIONS, population: int = POPULATION
) -> list[list[int]]:
    """The best packing after some generations, starting from ``elites`` or else from best fit."""
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    people = elites or [_best_fit([], list(range(len(sizes))), sizes, capacity)]
    rank = lambda bins: _fitness(bins, sizes, capacity)
    while len(people) < population and len(max(people, key=rank)) > least:
        bins: list[list[int]] = []
        order = rng.sample(range(len(sizes)), len(sizes))
        head = order[: len(order) // 3]
        people.append(_best_fit(_best_fit(bins, head, sizes, capacity), order[len(head) :], sizes, capacity))
    for _ in range(generations):
        people = sorted(people, key=rank, reverse=True)[:population]
        if len(people[0]) <= least:
            break
        people += [_crossover(*rng.sample(people, 2), sizes, capacity, rng) for _ in range(population)]
    return max(people, key=rank)


def pack(pieces: DataFrame, capacity: int = 4096, length_col: str = "length", region_pieces: int = REGION_PIECES) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces``.

    Lengths lie between 1 and ``capacity``. Pieces of a sequence follow each
    other from offset 0 without gaps. Repeated rows are packed one by one. An
    empty input gives an empty result. Columns named like the added ones are
    replaced.
    """
    numbered = stored(pieces.drop("sequence_id", "offset").withColumn("_no", F.monotonically_increasing_id()), "pieces")
    regions = max(1, -(-numbered.count() // region_pieces))
    state = numbered.select(
        F.pmod(F.xxhash64("_no"), F.lit(regions)).alias("region"), F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"),
        F.lit(0).alias("origin"), F.col("_no").alias("no"), F.col(length_col).cast("long").alias("size"), F.array(F.lit(-1)).alias("bins"),
    )
    schema = "region long, island int, origin int, no long, size long, bins array<int>"

    def epoch(number: int):
        def step(group: pd.DataFrame) -> pd.DataFrame:
            """``bins`` has each piece's bin in the island's own best individual and in the immigrant."""
            region, island = int(group.region.iloc[0]), int(group.island.iloc[0])
            merged = group.sort_values(["no", "origin"]).groupby("no", sort=True).agg(size=("size", "first"), bins=("bins", lambda x: [k for b in x for k in b]))
            sizes = merged["size"].tolist()
            elites = []
            for at in zip(*merged.bins, strict=True):
                if at[0] >= 0:
                    found: dict[int, list[int]] = {}
                    for i, k in enumerate(at):
                        found.setdefault(k, []).append(i)
                    elites.append(list(found.values()))
            best = evolve(sizes, capacity, elites, seed=region * 1009 + island * 101 + number)
            place = np.empty(len(sizes), np.int32)
            for k, b in enumerate(best):
                place[b] = k
            out = pd.DataFrame({"region": region, "island": island, "origin": island, "no": merged.index, "size": sizes, "bins": [[int(k)] for k in place]})
            return pd.concat([out, out.assign(island=(island + 1) % ISLANDS)]) if number < EPOCHS - 1 else out

        return step

    for number in range(EPOCHS):
        state = state.groupBy("region", "island").applyInPandas(epoch(number), schema)

    def laid_out(group: pd.DataFrame) -> pd.DataFrame:
        """Add offsets, and mark the least filled sequences as open."""
        group = group.sort_values(["sequence_id", "_no"])
        filled = group.groupby("sequence_id")["size"]
        return group.assign(offset=filled.cumsum() - group["size"], open=group.sequence_id.isin(filled.sum().nsmallest(LEAST_FILLED).index))

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        """Of the islands' individuals, the best one's sequences."""
        group = group.assign(bin=group.bins.str[0])
        best = min(group.groupby("island"), key=lambda x: (x[1].bin.nunique(), x[0]))[1]
        return laid_out(pd.DataFrame({"region": best.region, "_no": best.no, "size": best["size"], "sequence_id": best.region * 2**32 + best.bin}))

    def join_open(group: pd.DataFrame) -> pd.DataFrame:
        """Pack the open sequences of several regions anew, into as many at most."""
        group = group.sort_values("_no")
        ids, at = np.unique(group.sequence_id, return_inverse=True)
        sizes = group["size"].tolist()
        now = [np.flatnonzero(at == k).tolist() for k in range(len(ids))]
        best = evolve(sizes, capacity, [now, _best_fit([], list(range(len(sizes))), sizes, capacity)], seed=int(group.region.iloc[0]))
        for k, b in enumerate(best):
            at[b] = k
        return laid_out(group.assign(sequence_id=ids[at]))

    schema = "region long, _no long, size long, sequence_id long, offset long, open boolean"
    last = stored(state.groupBy("region").applyInPandas(settle, schema), "sequences")
    placed = last.where("not open")
    while regions > 1:
        regions = -(-regions // NEIGHBOURS)
        near = last.where("open").withColumn("region", F.floor(F.col("region") / NEIGHBOURS))
        last = stored(near.groupBy("region").applyInPandas(join_open, schema), "sequences")
        placed = placed.unionByName(last.where("not open"))
    placed = placed.unionByName(last.where("open")).select("_no", "sequence_id", "offset")
    return numbered.join(placed, "_no").drop("_no")


def packed_documents(spark: SparkSession, data_dir: str, docs: DataFrame | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents into training sequences of at most 4096 tokens."""
    docs = read(spark, data_dir, "documents") if docs is None else docs
    return pack(token_pieces(docs, vocabulary_path("word_bpe_49k.json", tokenizer_dir)))
