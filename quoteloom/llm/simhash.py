"""Near-duplicate detection by joining SimHash fingerprints on single-wildcard variants of their segments.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one
segment differs in at most one bit. Masking that bit makes the two segments equal, so an equi-join
finds the pair. The segments are about twice as long as exact matching would allow, which greatly
reduces random collisions.

Tables with one row per fingerprint or variant use sort-merge joins. Otherwise Spark would estimate their
size from the small Parquet files and collect them on the driver for broadcast, using far more memory.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    posexplode,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from quoteloom.llm.corpus import select_ids_and_texts, row_key, settle, text_hash
from quoteloom.operators.components import connected_components
from quoteloom.operators.joins import lookup_join
from quoteloom.sources.scratch import scratch_scope

BITS = 64

# Buckets with more distinct fingerprints than this skip the self-join and are connected without enumerating pairs.
BUCKET_LIMIT = 256

# Number of edges a task contracts at a time.
LINKS_PER_TASK = 1_000_000

_SHINGLES_AT_ONCE = 2**16


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    seed: int = 42,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns, per input row: ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``, the smallest
    id in its group. Fingerprints are deduplicated first, so exact duplicates never generate pairs.

    Null or blank text has fingerprint zero and is grouped as usual. Rows with a null id are grouped too,
    but never supply the ``component_id``. Duplicate rows get the same result. Other columns are
    ignored. Text length is unlimited, and empty input produces an empty result.
    """
    fingerprints = settle(compute_fingerprints(docs, shingle_words, seed))
    with scratch_scope():
        components = _assign_components(
            fingerprints, F.min("doc_id").alias("doc_id"), max_distance, bucket_limit
        )
        labels = (
            components.groupBy("root")
            .agg(F.min("doc_id").alias("component_id"))
            .hint("merge")
        )
        groups = settle(
            lookup_join(components, labels, ["root"]).select(
                "fingerprint", "component_id"
            ),
            outlive_scope=True,
        )
    return fingerprints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`simhash_groups` group, unchanged.

    Null ids sort last, so such a row is kept only if its group has no non-null id. Different texts with the same
    id are evaluated separately, and the text hash breaks ties. Rows with the same id and text collapse to one.
    """
    with scratch_scope():
        fingerprints = settle(
            compute_fingerprints(docs, shingle_words, carried=[text_hash()])
        )
        sort_key = struct(isnull("doc_id").alias("is_nameless"), row_key())
        components = _assign_components(
            fingerprints, F.min(sort_key).alias("turn"), max_distance, BUCKET_LIMIT
        )
        canonical_keys = settle(
            components.groupBy("root").agg(F.min("turn")["row_key"].alias("row_key")),
            outlive_scope=True,
        )
    keyed_docs = docs.select(row_key(text_hash()), struct("*").alias("row"))
    canonical_docs = keyed_docs.join(
        canonical_keys.hint("merge"), "row_key", "left_semi"
    )
    return (
        canonical_docs.groupBy("row_key")
        .agg(any_value("row").alias("row"))
        .select("row.*")
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    seed: int = 42,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bits set in more than half of the shingles' XXH64 hashes.

    Shingles are consecutive words, ASCII-lowercased and joined by spaces. Text shorter than ``shingle_words``
    forms a single shingle. The ``carried`` columns are passed through after ``doc_id``.
    """
    texts = select_ids_and_texts(docs, *carried)
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, fingerprint BIGINT"
    return texts.mapInArrow(partial(_fingerprint_batches, shingle_words, seed), schema)


def near_duplicate_edges(
    distinct: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) within ``max_distance``, with the connectivity of all such pairs."""
    masks = posexplode(_to_long_array(_variant_masks(max_distance))).alias(
        "variant", "mask"
    )
    signature = xxhash64("variant", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "signature"
    )
    index = distinct.select("fingerprint", masks).select(signature, "fingerprint")
    skewed_keys = settle(
        index.groupBy("signature")
        .count()
        .filter(col("count") > bucket_limit)
        .select("signature")
    )

    non_skewed = index.join(skewed_keys, "signature", "left_anti")
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    # Force a sort-merge join: the planner's size estimate ignores that each fingerprint explodes to one row per bit.
    pairs = non_skewed.join(
        non_skewed.withColumnRenamed("fingerprint", "other").hint("merge"), "signature"
    )
    verified = pairs.filter(
        (col("fingerprint") < col("other")) & (distance <= max_distance)
    ).drop("signature")

    skewed_fingerprints = (
        index.join(skewed_keys, "signature", "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return verified.unionByName(
        _edges_via_midpoints(skewed_fingerprints, max_distance)
    ).distinct()


def _assign_components(
    fingerprints: DataFrame, summary: Column, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``summary`` aggregate and its connected component's ``root``."""
    distinct = settle(fingerprints.groupBy("fingerprint").agg(summary))
    edges = near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, bucket_limit
    )
    roots = connected_components(_contract_edges(edges), "fingerprint", "other").toDF(
        "fingerprint", "root"
    )
    components = distinct.join(roots.hint("merge"), "fingerprint", "left")
    return components.withColumn("root", coalesce("root", "fingerprint"))


def _edges_via_midpoints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with work linear in the number of fingerprints, regardless of how many are similar.

    Two fingerprints match if and only if some midpoint is within half of ``max_distance`` of both, rounded
    down for one and up for the other. Every fingerprint that reaches a midpoint is connected to the
    smallest fingerprint within that midpoint's inner (rounded-down) radius.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(BITS), count)
    ]
    exploded = distinct.select(
        "fingerprint", explode(_to_long_array(flip_masks)).alias("flip")
    )
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
    min_fingerprint = F.min(
        when(bit_count("flip") <= inner_radius, col("fingerprint"))
    ).over(midpoint_window)
    return exploded.select("fingerprint", min_fingerprint.alias("other")).filter(
        "fingerprint != other"
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Shorten paths while preserving connectivity, so connected components needs fewer shuffle rounds.

    Connected fingerprints usually share their leading bits, so edges are partitioned by that prefix
    and each task replaces its local edges with star graphs.
    """
    edges, limit = settle(edges), LINKS_PER_TASK
    n_partitions = max(math.ceil(edges.count() / limit), 1)
    partition_key = shiftright(shiftrightunsigned("fingerprint", 33) * n_partitions, 31)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= limit:
                yield _build_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(pa.concat_batches(buffer))

    return edges.repartition(n_partitions, partition_key).mapInArrow(
        contract_partition, "fingerprint BIGINT, other BIGINT"
    )


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Connect each fingerprint to the smallest one in its connected component within this batch."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        low, high = np.sort(root[endpoints], axis=0)
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"fingerprint": nodes, "other": nodes[root]})


def _variant_masks(max_distance: int) -> list[int]:
    """Return one mask per bit, selecting the other bits in its segment."""
    n_segments = max_distance // 2 + 1
    bounds = [BITS * segment // n_segments for segment in range(n_segments + 1)]
    return [
        (1 << end) - (1 << start) - (1 << bit)
        for start, end in pairwise(bounds)
        for bit in range(start, end)
    ]


def _to_long_array(patterns: list[int]) -> Column:
    """Convert bit patterns to an array literal of signed 64-bit integers."""
    signed = [pattern - (pattern >> (BITS - 1) << BITS) for pattern in patterns]
    return expr(f"array({', '.join(f'{number}L' for number in signed)})")


def _fingerprint_batches(
    shingle_words: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        packed = b"".join(_fingerprint(text, shingle_words, seed) for text in texts)
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(np.frombuffer(packed, "<i8"))
        )


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))],
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
