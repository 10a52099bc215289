"""Five-stage pipeline that converts raw documents to training tokens using ``quoteloom.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All stages except the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm.corpus import read_corpus, settle
from quoteloom.llm.decontamination import drop_leaks
from quoteloom.llm.language_id import drop_unidentified, train_language_model
from quoteloom.llm.mixing import mix
from quoteloom.llm.queries import (
    NEAR_DUPLICATES,
    SOURCE_MIX,
    export_tokens,
    is_held_out,
)
from quoteloom.llm.simhash import drop_near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or an ambiguous language. A null ``lang`` is allowed."""
    return drop_unidentified(
        docs.select(COLUMNS), train_language_model(docs.filter(~is_held_out()))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), **NEAR_DUPLICATES)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_leaks(docs.select(COLUMNS), read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight. Copies keep their id."""
    return mix(docs.select(COLUMNS), **SOURCE_MIX)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to a token store, treating null text as empty, and return a listing of the store's contents."""
    return export_tokens(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
