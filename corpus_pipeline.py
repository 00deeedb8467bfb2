"""Prepare a text corpus for training.

Stages, each on what the one before it kept: drop documents of low quality,
keep one document of each group of near duplicates, cut passages that an
earlier document holds, drop documents with benchmark text, and mix the sources
in their target proportions.  Between stages the documents are Parquet files in
the shared checkpoint folder.

Stages read and keep the columns in ``COLUMNS``; other columns of the documents,
whatever they are called, are left out.  A document without text counts as one
with an empty text.  One without an id or source is treated like any other.  Of
repeated rows the near-duplicate stage keeps one.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.llm import benchmark_overlap, near_duplicates, quality, repeated_passages, source_mixture
from curvelab.session import scratch_path
from curvelab.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length that their text has now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs.select(*COLUMNS), model).where("score >= 0.5").select(*COLUMNS)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each near-duplicate group."""
    return near_duplicates.one_per_group(docs.select(*COLUMNS))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without what an earlier document holds; texts that were nothing
    else go."""
    left = repeated_passages.drop_repeated_passages(docs.select(*COLUMNS), whole_characters=True)
    return _documents(left.where("n_removed = 0 or trim(text) <> ''"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    found = benchmark_overlap.find_benchmark_text(docs.select(*COLUMNS), read_table(spark, data_dir, "benchmark"))
    return found.where("n_hit = 0").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mixture takes, once for each time: ``copy``
    counts from 1, and the last copy of a source's last document may be cut.
    Rows are in the order of the mixture, by the ``slot`` where a copy begins.
    Equal rows share evenly what is taken of them."""
    # A document is known by 96 bits of hash, as ids may be missing or repeat.
    row = F.struct(F.xxhash64("doc_id", "source", "text").alias("a"), F.hash("doc_id", "source", "text").alias("b"))
    marked = docs.select(*COLUMNS).withColumn("_row", row)
    sized = marked.select(F.col("_row").alias("doc_id"), "source", source_mixture.word_count(F.col("text")).alias("size"))
    documents, mixture = source_mixture.mix_sources(sized, repeats=2)
    each = documents.groupBy("doc_id").agg(F.max("size").alias("size"), F.floor(F.avg("taken")).alias("taken")).where("taken > 0")
    # A document comes twice at most: its copies begin at the first and last of these slots.
    begins = mixture.where("first_word = 0").groupBy("doc_id").agg(F.min("slot").alias("_first"), F.max("slot").alias("_last"))
    each = each.join(begins, "doc_id").withColumnRenamed("doc_id", "_row")
    copies = marked.join(each, "_row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    cut = F.array_join(F.slice(F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+"), F.lit(1), words.cast("int")), " ")
    slot = F.when(F.col("copy") == 1, F.col("_first")).otherwise(F.col("_last")).alias("slot")
    mixed = copies.withColumn("text", F.when(words < F.col("size"), cut).otherwise(F.col("text"))).select(*COLUMNS, "copy", words.alias("n_words"), slot)
    return mixed.repartitionByRange("slot", "doc_id").sortWithinPartitions("slot", "doc_id")


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate documents", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixture", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    path = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
