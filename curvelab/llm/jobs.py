"""Jobs of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curvelab.llm import benchmark_overlap, chat_format, language, near_duplicates, page_text, quality
from curvelab.llm import repeated_passages, source_mixture, tokens, vector_search, web_archive, whitening
from curvelab.session import scratch_path
from curvelab.sources.tables import read_table


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def remove_repeated_passages(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """What stays of each document once every passage of ``window`` bytes is
    kept only in the document with the smallest id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    left = repeated_passages.drop_repeated_passages(docs, window)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Which documents hold text of which benchmark items, and how many words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"), window)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        benchmark_overlap.item_digest(F.col("item_ids")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mixture of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", source_mixture.word_count(F.col("text")).alias("size"))
    return source_mixture.mix_sources(sized)[0].select("doc_id", "size", "source_size", "target", "taken")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_fold("doc_id", 3) != 1)
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels), keep_text=False)
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives below the checkpoint folder, read them
    back and describe each page's record."""
    path = scratch_path(spark, "warc")
    web_archive.write_archive(read_table(spark, data_dir, "pages"), path)
    stored = F.col("record_type") == "response"
    return web_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to", "complete",
    )


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    text = page_text.main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return text.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` best matches of each vector whose id ``every`` divides."""
    vectors = vector_search.usable_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_vectors(vectors, vectors.where(F.col("id") % every == 0), k)


def whiten_embeddings(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """The first principal components of every embedding, each of variance one."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), whitening.fixed_point(F.col("embedding")).alias("x"))
    return whitening.whiten(vectors, components).withColumnRenamed("id", "vec_id")


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(_fold("doc_id", 5) != 0))
    found = language.predict_language(docs.drop("lang"), model, keep_text=False)
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def tokenize_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and the text that they decode to, as digests.

    ``vocabulary`` is the path of a rank file; by default ``byte_bpe_50k.tiktoken``
    in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = tokens.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = tokens.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks, keep_text=False)
    return tokens.decode_tokens(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def describe_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what the formatted text holds: its
    turns, read back from it, and the text under the loss mask."""
    formatted = chat_format.format_conversations(turns).select(
        "conv_id", "valid", chat_format.formatted_text(F.col("segments")).alias("formatted"),
        chat_format.learned_text(F.col("segments")).alias("learned"),
    ).withColumn("turns", chat_format.parse_turns(F.col("formatted")))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(spelled.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "valid",
    )
