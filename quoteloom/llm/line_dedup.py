"""Cross-document line deduplication. Runs entirely in the JVM.

Only 128-bit line hashes are shuffled to identify duplicates. The result is a run-length encoded
bitmap per document, which can be stored and applied to the texts later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    asc,
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    flatten,
    length,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quoteloom.functions.columns import with_columns_once
from quoteloom.llm.corpus import select_ids_and_texts, settle
from quoteloom.llm.expressions import WHITESPACE, ascii_lower

_HASH_COLUMNS = ["hash_high", "hash_low"]


def line_keep_bitmaps(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep_largest_id: bool = True,
) -> DataFrame:
    """Compute a run-length encoded bitmap of the lines to keep in each document.

    The deduplication key is the line with surrounding whitespace trimmed and ASCII letters lowercased.
    If a key has at least ``min_length`` characters and occurs in at least ``min_documents`` documents,
    its lines are kept only in the document with the largest id (smallest if ``keep_largest_id`` is false).

    Returns one row per id: ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep``, the runs of kept lines
    as ``start`` (zero-based) and ``length``.

    A null or empty text counts as one empty line. Rows with a null id are skipped, and rows sharing an
    id count as one document. Other columns are ignored. Texts may be of any length, and empty input
    produces an empty result.
    """
    lines_df = settle(_hashed_lines(docs, min_length))
    doc_order = desc("doc_id") if keep_largest_id else asc("doc_id")

    # Salt each hash ("stripe") so that no task receives all rows of a hot key. Only the top-ranked documents
    # per salt bucket are re-ranked together, in bucket -1. The rest already rank past min_documents and are dropped.
    num_salt_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = (
        lines_df.dropna(subset=_HASH_COLUMNS)
        .drop("n_lines")
        .withColumn("stripe", pmod(F.hash("doc_id"), lit(num_salt_buckets)))
    )
    rerank_bucket = when(col("rank") <= min_documents, -1).otherwise(col("stripe"))
    ranked_df = _rank_documents(
        _rank_documents(salted_df, doc_order).withColumn("stripe", rerank_bucket),
        doc_order,
    )

    doc_count = F.max("rank").over(Window.partitionBy(*_HASH_COLUMNS, "stripe"))
    should_drop = (col("stripe") >= 0) | (
        (col("rank") > 1) & (doc_count >= min_documents)
    )
    dropped_df = (
        ranked_df.withColumn("goes", should_drop)
        .filter("goes")
        .select("doc_id", "position")
    )

    line_counts_df = lines_df.filter("position = 0").select("doc_id", "n_lines")
    grouped_by_doc = dropped_df.unionByName(
        line_counts_df, allowMissingColumns=True
    ).groupBy("doc_id")
    doc_summary_df = grouped_by_doc.agg(
        F.max("n_lines").alias("n_lines"),
        sort_array(collect_set("position")).alias("gaps"),
    )
    return doc_summary_df.select(
        "doc_id",
        col("n_lines").cast("long"),
        size("gaps").cast("long").alias("n_dropped"),
        _runs_between(col("gaps"), col("n_lines")).alias("keep"),
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines using its keep bitmap.

    Returns one row per row of ``docs``: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``, the
    kept lines joined with newlines. A document without a bitmap keeps every line.
    """
    lines = split("text", "\n")
    kept_lines = flatten(
        transform("keep", lambda run: F.slice("lines", run["start"] + 1, run["length"]))
    )
    joined_df = select_ids_and_texts(docs).join(
        bitmaps.filter("n_dropped > 0").select("doc_id", "keep"), "doc_id", "left"
    )
    deduplicated_df = with_columns_once(
        joined_df.select("doc_id", "keep", lines.alias("lines")),
        kept=coalesce(kept_lines, "lines"),
    )
    return deduplicated_df.select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        array_join("kept", "\n").alias("kept_text"),
    )


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash every line that meets ``min_length``. A document's first line is always emitted, to carry ``n_lines``."""
    split_df = (
        select_ids_and_texts(docs)
        .dropna(subset="doc_id")
        .select("doc_id", split("text", "\n").alias("lines"))
    )
    lines_df = split_df.select(
        "doc_id",
        size("lines").alias("n_lines"),
        posexplode_outer("lines").alias("position", "line"),
    )
    trimmed_line = btrim("line", lit(WHITESPACE))
    keyed_df = with_columns_once(
        lines_df,
        key=when(length(trimmed_line) >= min_length, ascii_lower(trimmed_line)),
    )
    meets_min_length = col("key").isNotNull()
    hash_cols = [
        when(meets_min_length, xxhash64(lit(name), "key")).alias(name)
        for name in _HASH_COLUMNS
    ]
    return keyed_df.filter(meets_min_length | (col("position") == 0)).select(
        "doc_id", "position", "n_lines", *hash_cols
    )


def _rank_documents(lines_df: DataFrame, doc_order: Column) -> DataFrame:
    """Rank documents within each hash and salt bucket in one pass, using range partitioning and a secondary sort."""
    partition_cols = [*_HASH_COLUMNS, "stripe"]
    sorted_df = lines_df.repartitionByRange(*partition_cols).sortWithinPartitions(
        *partition_cols, doc_order, "position"
    )
    return sorted_df.withColumn(
        "rank",
        dense_rank().over(Window.partitionBy(*partition_cols).orderBy(doc_order)),
    )


def _runs_between(dropped_positions: Column, line_count: Column) -> Column:
    """Run-length encode the positions in ``[0, line_count)``, excluding ``dropped_positions`` (sorted ascending)."""
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, line_count),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
