"""Shard a corpus so that identical text windows are co-located, then remove the duplicates.

A window is a fixed number of consecutive units (bytes or words). Its partition key is its minimizer,
the minimum hash of the n-grams inside it, so identical windows have the same key. Adjacent windows
usually share a key, and the text covered by such a run of windows is called a *piece*.

1. Skip runs whose key occurs only once in the corpus, since they cannot contain a duplicate.
2. Extract the remaining runs as pieces. Identical pieces are deduplicated before the shuffle, so a
   passage with a billion copies is indexed once.
3. Split skewed keys (too many distinct pieces) using longer n-grams, up to the full window.
4. Pack the pieces into shards of bounded size. A caller-supplied text index identifies the duplicate
   windows in each shard.

Hashes are used only for partitioning. Duplicates are detected by comparing the text itself.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    length,
    lit,
    struct,
    transform,
)

from quoteloom.llm.corpus import select_ids_and_texts, settle
from quoteloom.llm.pieces import RepeatSearch
from quoteloom.operators.joins import lookup_join
from quoteloom.sources.scratch import scratch_scope

_PIECE = "key BIGINT, content BINARY, doc_id BIGINT, start INT"


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Remove duplicate windows from each document.

    Returns, per input row: ``doc_id``, ``n_units``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes.
    """
    texts = select_ids_and_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("content")
    )
    with scratch_scope():
        search_results = settle(
            _search_shards(texts.dropna(subset="doc_id"), search), outlive_scope=True
        )
    schema = "doc_id BIGINT, n_units BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start INT, length INT>>, kept BINARY"
    return texts.join(search_results, "doc_id", "left").mapInArrow(
        search.remove, schema
    )


def _search_shards(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each document's candidate runs (``suspects``) and the windows ruled out as repeats (``cleared``)."""
    grams = search.window - max(search.window // 3, 1) + 1
    candidates = settle(_find_candidate_runs(texts, grams, search))
    raw_pieces = (
        texts.join(candidates, "doc_id")
        .mapInArrow(search.cut, _PIECE)
        .withColumn("copied", lit(False))
    )
    pieces = _split_crowded_keys(settle(_deduplicate_pieces(raw_pieces)), grams, search)
    non_duplicate_runs = (
        pieces.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(search.clear, "doc_id BIGINT, start INT, length INT")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "length")).alias("cleared"))
    )
    runs = transform("suspects", lambda run: run.dropFields("key"))
    return candidates.withColumn("suspects", runs).join(
        non_duplicate_runs, "doc_id", "left"
    )


def _find_candidate_runs(
    texts: DataFrame, grams: int, search: RepeatSearch
) -> DataFrame:
    """Return each document's runs whose minimizer occurs more than once in the corpus."""
    schema = "key BIGINT, doc_id BIGINT, start INT, length INT, sightings INT"
    runs = settle(texts.mapInArrow(partial(search.list_runs, grams), schema))
    duplicate_keys = (
        runs.groupBy("key")
        .agg(F.sum("sightings").alias("n"))
        .filter("n > 1")
        .select("key")
    )
    candidates = collect_set(struct("start", "length", "key")).alias("suspects")
    return (
        lookup_join(runs, duplicate_keys, ["key"], "left_semi")
        .groupBy("doc_id")
        .agg(candidates)
    )


def _split_crowded_keys(
    pieces: DataFrame, grams: int, search: RepeatSearch
) -> DataFrame:
    """Split the pieces of skewed keys using fewer, longer n-grams until each key fits in a shard."""
    non_skewed_dfs = []
    while grams > 1:
        key_sizes = pieces.groupBy("key").agg(F.sum(length("content")).alias("size"))
        skewed_keys = settle(
            key_sizes.filter(col("size") > search.shard_bytes).select("key")
        )
        if skewed_keys.isEmpty():
            break
        grams = max(grams // 4, 1)
        non_skewed_dfs.append(pieces.join(skewed_keys, "key", "left_anti"))
        skewed_pieces = pieces.join(skewed_keys, "key", "left_semi")
        pieces = settle(
            _deduplicate_pieces(
                skewed_pieces.mapInArrow(
                    partial(search.cut_again, grams), f"{_PIECE}, copied BOOLEAN"
                )
            )
        )
    return reduce(DataFrame.unionByName, non_skewed_dfs, pieces)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the first occurrence of each piece, setting ``copied`` if it also occurs elsewhere."""
    # Pack doc_id and start into one exact decimal: its min uses a hash aggregate, while a struct's needs a sort.
    location = col("doc_id").cast("decimal(19,0)") + col("start").cast(
        "decimal(10,0)"
    ) * expr("0.0000000001BD")
    first_doc_id = floor(F.min(location))
    return pieces.groupBy("key", "content").agg(
        first_doc_id.cast("long").alias("doc_id"),
        ((F.min(location) - first_doc_id).cast("decimal(10,10)") * 10**10)
        .cast("int")
        .alias("start"),
        (bool_or("copied") | (F.min(location) < F.max(location))).alias("copied"),
    )
