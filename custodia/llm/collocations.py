"""Collocations: phrases of two or three words that occur more often together than their parts let expect.

The text of each language is dealt to shards. A shard keeps its words, as
numbers, in an FM-index: its suffixes sorted by their first two words, and for
each of them the word before it. A phrase is an interval of the suffixes; it
grows to the right by splitting its interval at the next word, and to the left
by the words before the interval. So every phrase is found with its count, and
the shards' counts add up to the corpus's. Phrases are then scored by the worst
place to cut them in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.llm.common import pack_numbers, read, stored, unpack_numbers

LEAST_COUNT, BEST = 10, 2000
#: A phrase goes if a longer one around it has this many per cent of its occurrences.
COVERED_PERCENT = 50
#: Characters of one language in a shard, and phrases that are summed up at once.
SHARD_CHARS, SUMMED_PHRASES = 6 << 20, 1 << 20

_BREAK = b"\xff"  # no byte of UTF-8 text
_BYTES = bytes.maketrans(b"\t.,;:!?\n\x0b\x0c\r", b" " + _BREAK * 10)


def words_of(text: str) -> list[bytes]:
    """A text's words, with A to Z in lower case, and a break for each punctuation mark or line end."""
    marked = text.encode().lower().translate(_BYTES).replace(_BREAK, b" " + _BREAK + b" ")
    return [w for w in marked.split(b" ") if w]


class ShardIndex:
    """FM-index of ``text``, numbers of words above 0; phrases don't span a 0."""

    def __init__(self, text: np.ndarray):
        self.text = text = np.concatenate([[0], text, [0, 0]]).astype(np.int64)
        self.words = int(text.max()) + 1
        first = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
        self.suffixes = first[np.argsort(text[first] * self.words + text[first + 1], kind="stable")]
        self.before = text[self.suffixes - 1]

    def right_extensions(self) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of two words: the interval of each word, split at the word that follows. Rows of words, and where each interval begins."""
        pairs = np.stack([self.text[self.suffixes], self.text[self.suffixes + 1]])
        starts = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[: pairs.shape[1]])
        return pairs[:, starts], starts

    def left_extensions(self, phrases: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases with one more word in front, and their counts."""
        interval = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(self.suffixes))))
        found, counts = np.unique((interval * self.words + self.before)[self.before > 0], return_counts=True)
        return np.concatenate([[found % self.words], phrases[:, found // self.words]]), counts

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases of two and three words (the third is 0 where there is none), and their counts."""
        two, starts = self.right_extensions()
        three, counts = self.left_extensions(two, starts)
        two = np.concatenate([two, np.zeros((1, two.shape[1]), np.int64)])
        return np.concatenate([two, three], axis=1), np.append(np.diff(np.append(starts, len(self.suffixes))), counts)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Words (id, lang, word, count) and phrases (first, second, third, count) that occur at least ``least`` times.

    Phrases hold the ids of their words, third being 0 in those of two. Their
    words are of one language; a null language is ``und``. Every row's text
    counts, copies too. The total of all words of a language is in column n.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each shard: its distinct words, their counts, and its text by number of the word."""
        part, made, held = TaskContext.get().partitionId() << 32, 0, {}

        def shard(lang: str) -> pa.RecordBatch:
            nonlocal made
            numbers, streams, _ = held.pop(lang)
            text, made = np.concatenate(streams), made + 1
            counts = np.bincount(text, minlength=len(numbers))[1:]
            row = [[part + made], [lang], [[w.decode() for w in list(numbers)[1:]]], [counts], [pack_numbers(text)], [int(counts.sum())]]
            types = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], ["shard", "lang", "words", "counts", "text", "total"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if not (found := words_of(text.as_py() or "")):
                    continue
                numbers, streams, chars = held.get(lang) or held.setdefault(lang, ({_BREAK: 0}, [], 0))
                streams.append(np.array([numbers.setdefault(w, len(numbers)) for w in (*found, _BREAK)], np.int64))
                held[lang] = numbers, streams, chars + len(text.as_py())
                if held[lang][2] >= SHARD_CHARS:
                    yield shard(lang)
                elif sum(h[2] for h in held.values()) >= 2 * SHARD_CHARS:
                    yield shard(max(held, key=lambda k: held[k][2]))
        for lang in list(held):
            yield shard(lang)

    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    shards = stored(texts.mapInArrow(deal, "shard long, lang string, words array<string>, counts array<long>, text binary, total long"), "phrase-shards")
    seen = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("no", "w")).select("shard", "lang", "no", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    frequent = seen.groupBy("lang", "word").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    totals = shards.groupBy("lang").agg(F.sum("total").alias("n"))
    words = stored(frequent.join(totals, "lang").withColumn("id", F.monotonically_increasing_id() + 1), "phrase-words")
    known = seen.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("shard").agg(F.collect_list(F.struct("no", "id")).alias("known"))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2 * (totals.agg(F.sum("n")).first()[0] or 0) // SUMMED_PHRASES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The phrases of each shard, dealt by their first two words."""
        for batch in batches:
            for text, known in zip(batch.column("text"), batch.column("known"), strict=True):
                no, ids = (known.values.field(k).to_numpy() for k in (0, 1))
                text = unpack_numbers(text.as_py()).view(np.int64)
                ids, rank = np.unique(ids, return_inverse=True)
                numbers = np.zeros(max(text.max(), no.max() + 1) + 1, np.int64)  # a rare word ends a phrase
                numbers[no + 1] = rank + 1
                phrases, counts = ShardIndex(numbers[text]).phrases()
                phrases = np.append(0, ids)[phrases]
                part = (phrases[0] * 0x9E3779B97F4A7C1 + phrases[1] * 0x85EBCA77C2B2AE3 >> 20) % parts
                order = np.argsort(part, kind="stable")
                table, edges = np.concatenate([phrases, [counts]])[:, order], np.flatnonzero(np.diff(part[order], prepend=-1))
                packed = [pack_numbers(t) for t in np.split(table, edges[1:], axis=1)] if len(edges) else []
                yield pa.RecordBatch.from_arrays([pa.array(part[order][edges], pa.int64()), pa.array(packed, pa.binary())], ["part", "phrases"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up the shards' counts; rows come sorted by part."""
        part, held = None, []

        def summed() -> pa.RecordBatch:
            table = np.concatenate(held, axis=1)
            table = table[:, np.lexsort(table[2::-1])]
            starts = np.flatnonzero(np.append(True, (table[:3, 1:] != table[:3, :-1]).any(axis=0)))
            counts = np.add.reduceat(table[3], starts)
            often = counts >= least
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (*table[:3, starts[often]], counts[often])], ["first", "second", "third", "count"])

        for batch in batches:
            for p, phrases in zip(batch.column("part").to_pylist(), batch.column("phrases"), strict=True):
                if p != part and held:
                    yield summed()
                    held = []
                part = p
                held.append(unpack_numbers(phrases.as_py()).view(np.int64).reshape(4, -1))
        if held:
            yield summed()

    counted = shards.select("shard", "text").join(known, "shard").select("text", "known").mapInArrow(count, "part long, phrases binary")
    phrases = counted.repartition("part").sortWithinPartitions("part").mapInArrow(add, "first long, second long, third long, count long")
    return words, stored(phrases, "phrases")


def _cut(left: str, right: str, after: int) -> Column:
    """Score of a phrase cut after some words. Decimals hold the products, which may exceed 64 bits."""
    big = lambda c: f"cast({c} as decimal(13,0))"
    score = F.expr(f"cast(1000000 as decimal(7,0)) * {big('a')} * {big('a')} div ({big(left)} * {big(right)})")
    return F.struct(score.alias("score"), F.lit(after).alias("after"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``best`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase of two or three words within punctuation occurs ``a`` times, its
    parts ``l`` and ``r`` times, at the cut that gives the lowest score, which is
    a * a / (l * r) in millionths; ``n`` is the number of words in the language.
    Phrases that occur fewer than ``least`` times are left out, as are those
    that mostly occur within a longer one. Ties go to the more frequent phrase,
    then by name. Null and empty texts have no phrases.
    """
    words, phrases = phrase_counts(docs, least, lang_col, text_col)
    two, three = (phrases.where(c).withColumnRenamed("count", "a") for c in ("third = 0", "third > 0"))
    named = lambda at: words.select(F.col("id").alias(at), F.col("word").alias(f"{at}_word"), F.col("count").alias(f"{at}_count"))
    around = three.select("first", "second", "a").unionByName(three.select(F.col("second").alias("first"), F.col("third").alias("second"), "a"))
    covering = around.groupBy("first", "second").agg(F.max("a").alias("longer"))
    kept = two.join(covering, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True)))
    of_two = kept.join(named("first"), "first").join(named("second"), "second").select(
        "first", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", _cut("first_count", "second_count", 1).alias("cut")
    )
    parts = three.join(two.select("first", "second", F.col("a").alias("front")), ["first", "second"]).join(
        two.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("back")), ["second", "third"]
    )
    of_three = parts.join(named("first"), "first").join(named("second"), "second").join(named("third"), "third").select(
        "first", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a", F.least(_cut("first_count", "back", 1), _cut("front", "third_count", 2)).alias("cut")
    )
    scored = of_two.unionByName(of_three).join(words.select(F.col("id").alias("first"), "lang", "n"), "first")
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    # The best of each share first, so that no task sorts all phrases of a language.
    shares = F.pmod(F.xxhash64("phrase"), F.lit(max(1, round((phrases.count() / best) ** 0.5))))
    scored = scored.withColumn("share", shares).withColumn("rank", rank("share")).where(F.col("rank") <= best)
    return scored.withColumn("rank", rank()).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of all documents, by language."""
    return collocations(read(spark, data_dir, "documents"))
