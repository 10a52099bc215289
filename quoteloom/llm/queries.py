"""Queries that run each corpus operator with production settings on a full table in a data directory.

Text and token ids are reported as digests to keep results small and comparable across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from quoteloom.llm.corpus import read_corpus
from quoteloom.llm.decontamination import flag_leaks
from quoteloom.llm.language_id import identify_languages, train_language_model
from quoteloom.llm.line_dedup import apply_keep_bitmaps, line_keep_bitmaps
from quoteloom.llm.mixing import plan_mix
from quoteloom.llm.quality import assess_quality
from quoteloom.llm.simhash import simhash_groups
from quoteloom.llm.substring_dedup import remove_repeated_words
from quoteloom.llm.suffix_dedup import remove_repeated_bytes
from quoteloom.llm.token_store import read_tokens, write_tokens
from quoteloom.llm.url_filter import ALLOW, BLOCK, filter_urls
from quoteloom.sources.scratch import new_scratch_path

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

NEAR_DUPLICATES = {"shingle_words": 3, "max_distance": 2}

SOURCE_MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the nearest language, and quality filter result."""
    return assess_quality(read_corpus(spark, data_dir))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines that appear in five or more documents and summarize the result per document."""
    docs = read_corpus(spark, data_dir)
    deduplicated = apply_keep_bitmaps(
        docs, line_keep_bitmaps(docs, min_length=40, min_documents=5)
    )
    return deduplicated.select("doc_id", "n_lines", "n_dropped", _digest("kept_text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the matching item."""
    return flag_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarize the result per document."""
    deduplicated = remove_repeated_bytes(read_corpus(spark, data_dir), min_bytes=400)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _digest("kept"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules or trees trained on the rule-labeled URLs."""
    return filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read it back."""
    return export_tokens(read_corpus(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out())
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(read_corpus(spark, data_dir), **NEAR_DUPLICATES)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences seen earlier in the corpus and summarize the result per document."""
    deduplicated = remove_repeated_words(read_corpus(spark, data_dir), min_words=20)
    return deduplicated.select("doc_id", "n_words", "n_removed", _digest("kept_text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    mix_plan = plan_mix(read_corpus(spark, data_dir), **SOURCE_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


QUERIES = (
    quality_verdicts,
    shared_line_removal,
    benchmark_leaks,
    repeated_byte_removal,
    url_verdicts,
    token_export,
    language_predictions,
    near_duplicate_groups,
    repeated_word_removal,
    source_mix,
)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def export_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a token store to the shared scratch directory, then decode it and return per-document metadata.

    ``tokenizer_dir`` contains the tokenizer file and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    store_path = new_scratch_path(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, store_path, tokenizer_file, END_OF_DOCUMENT)
    return read_tokens(docs.sparkSession, store_path, with_ids=False)


def _digest(column: str) -> Column:
    return sha2(column, 256).alias("kept_sha256")
