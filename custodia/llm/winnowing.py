"""Document fingerprints by winnowing.

A text's words give rolling k-gram hashes; of every window of consecutive
k-grams the smallest hash is kept, the rightmost one on ties, with its position.
Two texts that share at least ``WINDOW + GRAM - 1`` consecutive words therefore
share a fingerprint. All of it is column expressions on each document's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.llm.common import read, stored

GRAM = 4
WINDOW = 4
#: Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
#: Each of these, and of a run of more than 24 others, is a word of its own, so that equal passages have equal words at any offset.
WORD = rf"(?<![^\s{UNSPACED}])[^\s{UNSPACED}]{{1,24}}+(?![^\s{UNSPACED}])|\S"
#: Low bits of a selected key hold the position, counted down so that the least key is the rightmost.
POSITION_BITS = 27
LAST_POSITION = (1 << POSITION_BITS) - 1
#: Neighbouring ids that are ordered together.
BUCKET_IDS = 512


def _next_to(values: str, step: int, join) -> Column:
    """Every element joined with the one ``step`` places on."""
    return F.transform(values, lambda x, i: join(x, F.get(F.col(values), i + step)))


def with_fingerprint(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add array<long> ``name``: per selected k-gram its hash in the high bits, its position in the low ones.

    A text with fewer words than a k-gram gives one hash of what it has; a null
    or empty text gives an empty array.
    """
    kept = [c for c in df.columns if c != name]
    df = df.select(*kept, F.transform(F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("_g"))
    step, words = 1, F.size("_g")
    df = df.withColumn("_n", words)
    while step < GRAM:
        df = df.withColumn("_g", _next_to("_g", step, lambda x, y: F.xxhash64(x, y)))
        step *= 2
    df = df.withColumn(
        "_g",
        F.transform(
            F.slice("_g", F.lit(1), F.greatest(F.col("_n") - (GRAM - 1), F.least(F.col("_n"), F.lit(1)))),
            lambda x, i: F.shiftleft(F.shiftrightunsigned(x, POSITION_BITS + 1), POSITION_BITS).bitwiseOR((F.lit(LAST_POSITION) - i).cast("long")),
        ),
    )
    step = 1
    while step < WINDOW:
        df = df.withColumn("_g", _next_to("_g", step, F.least))
        step *= 2
    windows = F.slice("_g", F.lit(1), F.greatest(F.size("_g") - (WINDOW - 1), F.least(F.size("_g"), F.lit(1))))
    return df.select(*kept, F.array_distinct(windows).alias(name))


def hashes(keys: Column) -> Column:
    return F.array_distinct(F.transform(keys, lambda x: F.shiftright(x, POSITION_BITS)))


def as_text(keys: Column) -> Column:
    """A readable fingerprint: hexadecimal hash and word position of each selected k-gram."""
    return F.array_join(
        F.transform(keys, lambda x: F.concat(F.lower(F.hex(F.shiftright(x, POSITION_BITS))), F.lit("@"), (F.lit(LAST_POSITION) - x.bitwiseAND(F.lit(LAST_POSITION))).cast("string"))), " "
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of all hashes of either side that both have; 1 for two empty sides."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)).cast("double") / either)


def _following(ids: DataFrame) -> DataFrame:
    """For each distinct ``bucket``, the first id of the next one; after the last comes the first."""
    heads = stored(
        ids.groupBy("bucket").agg(F.min("id").alias("head")).repartitionByRange("head").withColumn("part", F.spark_partition_id()), "heads"
    )
    firsts = heads.groupBy("part").agg(F.min("head").alias("first"))
    onward = firsts.select("part", F.coalesce(F.lead("first").over(Window.orderBy("part")), F.min("first").over(Window.partitionBy())).alias("beyond"))
    within = F.lead("head").over(Window.partitionBy("part").orderBy("head"))
    return heads.withColumn("next", within).join(onward, "part").select("bucket", F.coalesce("next", "beyond").alias("next"))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, text, keys, next_text, next_keys): every document beside the next one by ascending id.

    Integer ids are ordered within buckets of ``BUCKET_IDS`` neighbouring
    values; the first document of the next bucket comes in as a guest. Rows with
    equal ids follow each other by text. A row without an id has no next text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    bucket = F.floor(F.col("id") / BUCKET_IDS)
    following = _following(rows.where("id is not null").select("id", bucket.alias("bucket")))
    guests = rows.join(following.withColumnRenamed("next", "id"), "id").select("id", "text", "bucket", F.lit(True).alias("guest"))
    own = rows.select("id", "text", F.coalesce(bucket, F.xxhash64("text")).alias("bucket"), F.lit(False).alias("guest"))
    dealt = with_fingerprint(own.unionByName(guests).repartition("bucket"), "text", "keys")
    order = Window.partitionBy("bucket").orderBy("guest", "id", "text")
    near = lambda c: F.when(F.col("id").isNotNull(), F.lead(c).over(order))
    return dealt.select("id", "text", "keys", "guest", near("text").alias("next_text"), near("keys").alias("next_keys")).where("not guest").drop("guest")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half is the next document's beginning.

    Shows how far fingerprints follow an edit and tell neighbours apart.
    """
    docs = with_next_text(read(spark, data_dir, "documents"))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    docs = with_fingerprint(docs.select("id", "text", "keys", "next_keys", n.cast("long").alias("n_chars"), edited.alias("edited")), "edited", "edited_keys")
    docs = docs.select(
        "id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "keys", "edited_keys",
        hashes(F.col("keys")).alias("a"), hashes(F.col("edited_keys")).alias("b"), hashes(F.coalesce("next_keys", F.array().cast("array<long>"))).alias("c"),
    )
    return docs.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", as_text(F.col("keys")).alias("fingerprint"), as_text(F.col("edited_keys")).alias("edited_fingerprint"),
        likeness(F.col("a"), F.col("b")).alias("near_edited"), likeness(F.col("a"), F.col("c")).alias("near_next"),
    )
