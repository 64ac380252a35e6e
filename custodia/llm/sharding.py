"""Sharding by extendible hashing.

A directory is indexed by the first bits of every row's hash. Neighbouring
entries share a shard as long as it fits the byte limit; only a shard that is
too large splits on one more bit, so shards differ in how many bits they use.
Where the bits of the directory don't suffice, just the rows of such a shard are
looked at again, with more bits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.common import read, stored

SHARD_BYTES = 64 << 20
HASH_BITS = 63
#: Bits that are looked at next where those of the directory don't suffice.
MORE_BITS = 4


def _prefix(hash_col: str, depth: int) -> Column:
    return F.shiftright(hash_col, HASH_BITS - depth)


def directory(rows: DataFrame, limit: int) -> tuple[DataFrame, list[int]]:
    """The directory of ``rows`` (hash, bytes): (bits, entry, depth, shard_bytes, shard_rows), and all values of bits.

    A row's entry is the first ``bits`` bits of its hash, and its shard shares
    ``depth`` of them: the fewest with which it fits ``limit``, or holds a single
    hash, which no bit can part.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    bits, least, found, used = 3 + max(0, math.ceil(math.log2(max(1, total) / limit))), 0, [], []
    sizes = [F.sum("bytes").alias("bytes"), F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")]
    rows = rows.select("hash", "bytes", F.lit(1).alias("n"), F.col("hash").alias("low"), F.col("hash").alias("high"))
    while True:
        entries = stored(rows.groupBy(_prefix("hash", bits).alias("entry")).agg(*sizes), "directory")
        levels = entries.withColumn("depth", F.explode(F.sequence(F.lit(least), F.lit(bits)))).withColumn("prefix", F.expr(f"shiftright(entry, {bits} - depth)"))
        fitting = levels.groupBy("depth", "prefix").agg(*sizes).where((F.col("bytes") <= limit) | (F.col("low") == F.col("high")))
        shards = levels.select("entry", "depth", "prefix").join(fitting, ["depth", "prefix"]).groupBy("entry").agg(F.min(F.struct("depth", "bytes", "n")).alias("s"))
        found.append(stored(shards.select(F.lit(bits).alias("bits"), "entry", "s.depth", F.col("s.bytes").alias("shard_bytes"), F.col("s.n").alias("shard_rows")), "directory"))
        used.append(bits)
        too_large = entries.join(found[-1], "entry", "left_anti").select("entry")
        if too_large.isEmpty():
            return reduce(DataFrame.unionByName, found), used
        rows = rows.withColumn("entry", _prefix("hash", bits)).join(too_large, "entry", "left_semi").drop("entry")
        bits, least = min(HASH_BITS, bits + MORE_BITS), bits + 1


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every row: (id, bytes, shard, depth, shard_bytes, shard_rows).

    ``shard`` spells the hash bits that its rows share; a single shard is ''. The
    hash covers id and text, so neither a frequent or null id nor a group of
    equal texts weighs on one shard. A row larger than ``limit``, or rows equal
    in both, are a shard of their own. A null text has 0 bytes.
    """
    rows = docs.select(
        F.col(id_col), F.shiftrightunsigned(F.xxhash64(id_col, text_col), 1).alias("hash"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")
    )
    rows = stored(rows, "shard-rows")
    entries, bits = directory(rows.select("hash", "bytes"), limit)
    # Each row has a single entry, whatever its bits.
    asked = F.explode(F.array(*[F.struct(F.lit(b).alias("bits"), _prefix("hash", b).alias("entry")) for b in bits]))
    placed = rows.select("*", asked.alias("at")).select("*", "at.*").join(entries, ["bits", "entry"])
    shard = F.expr("substring(lpad(bin(entry), bits, '0'), 1, depth)")
    return placed.select(id_col, "bytes", shard.alias("shard"), "depth", "shard_bytes", "shard_rows")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to shards of at most 64 MiB of text."""
    return assign_shards(read(spark, data_dir, "documents"))
