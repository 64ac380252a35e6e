"""From raw documents to training sequences.

Documents of low quality go first, then all but one document of each group of
near duplicates, then passages that an earlier document has; what is left is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import ngram_join, passage_dedup, quality_classifier, sequence_packing
from custodia.llm.common import read, stored

#: Shorter repetitions, such as a common phrase or a license line, stay.
PASSAGE_BYTES = 100


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, learned from the labels, rejects; where no document has a label, all stay."""
    labels = read(spark, sf_dir, "labels").where("quality is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
    if labels.isEmpty():
        return docs
    model = quality_classifier.train(docs, labels)
    scored = quality_classifier.score(docs, model, name="_quality")
    return scored.where(F.col("_quality") >= quality_classifier.REJECT_BELOW).drop("_quality")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 per cent common five-word shingles keep the one with the smallest id."""
    groups = ngram_join.similar_documents(docs, words=5, percent=80)
    return docs.join(groups.where("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id has; a document that consists of them goes."""
    cut = passage_dedup.remove_repeats(docs, PASSAGE_BYTES, whole_characters=True)
    cut = cut.where((F.size("removed") == 0) | (F.trim("kept") != ""))
    changed = F.size("removed") > 0
    return cut.withColumns({"text": F.when(changed, F.col("kept")).otherwise(F.col("text")), "n_chars": F.when(changed, F.char_length("kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens."""
    return sequence_packing.packed_documents(spark, sf_dir, docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one reads what the one before it wrote."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
