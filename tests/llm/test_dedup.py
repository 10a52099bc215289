"""Test the four deduplicators against brute force on corpora with overlaps, skewed passages and edge cases."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from quoteloom.llm import repeats, simhash
from quoteloom.llm.line_dedup import apply_keep_bitmaps, line_keep_bitmaps
from quoteloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_edges,
    simhash_groups,
)
from quoteloom.llm.substring_dedup import remove_repeated_words
from quoteloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, with_edge_case_texts
from tests.support import assert_rows_equal, to_sorted_rows, settings_of, table

# Joins against the small list of hot buckets, whose size the planner knows.
HOT_SIGNATURE_JOINS = {("signature", "LeftAnti"), ("signature", "LeftSemi")}


@pytest.fixture
def patchwork(chance):
    """Return overlapping texts, a third of which share a hot passage, plus periodic texts and one long text."""
    base_text = generate_text(chance, 1_500, "bb")
    hot_passage = generate_text(chance, 90, "cc")

    def sample_substring():
        start = chance.randrange(len(base_text))
        return base_text[start : start + chance.choice([30, 200, 380, 420, 900])]

    texts = [
        f"{generate_text(chance, chance.randrange(60))} {sample_substring()}\n{hot_passage * (n % 3 == 0)} {generate_text(chance, chance.randrange(60))}"
        for n in range(120)
    ]
    long_text = generate_text(chance, 40_000)
    periodic_texts = [
        "a" * 399,
        "b" * 400,
        "c" * 401,
        "da " * 20,
        "de " * 21,
        "xy " * 9_000,
    ]
    return with_edge_case_texts(
        [
            *texts,
            *texts[:5],
            texts[7].replace(" ", " \t"),
            *periodic_texts,
            f"{long_text} {long_text[70_000:71_000]}",
        ]
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(400, 4_000), (7, 2**21)])
def test_remove_repeated_bytes_removes_all_occurrences(
    spark, patchwork, window, shard_bytes
):
    first_id, first_text = next(iter(patchwork.items()))
    docs = documents(
        spark, [*patchwork.items(), (first_id, first_text), (None, first_text)]
    )
    actual = remove_repeated_bytes(docs, window, shard_bytes)
    byte_counts = {
        doc_id: len((text or "").encode()) for doc_id, text in patchwork.items()
    }
    expected = [
        (
            doc_id,
            byte_counts[doc_id],
            byte_counts[doc_id] - len(kept_bytes),
            spans,
            kept_bytes,
        )
        for doc_id, (kept_bytes, spans) in brute_force.deduplicate_byte_spans(
            patchwork, window
        ).items()
    ]
    null_id_row = (None, byte_counts[first_id], 0, 0, first_text.encode())
    assert_rows_equal(
        actual.withColumn("spans", F.size("spans")),
        [*expected, expected[0], null_id_row],
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(20, 1_500), (2, 2**21)])
def test_remove_repeated_words_keeps_first_occurrence(
    spark, patchwork, window, shard_bytes
):
    first_id, first_text = next(iter(patchwork.items()))
    docs = documents(
        spark, [*patchwork.items(), (first_id, first_text), (None, "xy " * 30)]
    )
    actual = remove_repeated_words(docs, window, shard_bytes).drop("spans")
    word_counts = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in patchwork.items()
    }
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(brute_force.split_words(kept_text)),
            kept_text,
        )
        for doc_id, kept_text in brute_force.deduplicate_word_spans(
            patchwork, window
        ).items()
    ]
    assert_rows_equal(
        actual, [*expected, expected[-1], (None, 30, 0, " ".join(["xy"] * 30))]
    )


def test_hot_phrase_does_not_skew_shards(spark, chance, monkeypatch):
    phrase = generate_text(chance, 19)
    max_key_sizes = []
    original_split = repeats._split_crowded_keys

    def split_and_record_size(*args):
        chunks = original_split(*args)
        max_key_sizes.append(
            max(
                size
                for _, size in chunks.groupBy("key")
                .agg(F.sum(length("content")))
                .collect()
            )
        )
        return chunks

    monkeypatch.setattr(repeats, "_split_crowded_keys", split_and_record_size)
    docs = documents(
        spark,
        [
            (
                n,
                f"{generate_text(chance, 20)} {n} {phrase} {n} {generate_text(chance, 20)}",
            )
            for n in range(400)
        ],
    )
    assert (
        remove_repeated_words(docs, shard_bytes=3_000).filter("n_removed > 0").isEmpty()
    )
    assert max_key_sizes[0] <= 3_000


@pytest.mark.parametrize("owner", [max, min])
def test_line_dedup_keeps_shared_lines_in_one_document(spark, chance, owner):
    def vary_formatting(line):
        ascii_upper = line.encode().upper().decode()
        return chance.choice(
            [line, f" \t{line}\r", ascii_upper, line.upper(), f"\u00a0{line}"]
        )

    line_pool = [
        "é" * 39,
        "é" * 40,
        "😀" * 39,
        "x" * 40,
        *(generate_text(chance, 9, chance.choice(["aa", "bb"])) for _ in range(60)),
    ]
    texts = [
        "\n".join(
            [
                *map(vary_formatting, chance.choices(line_pool, k=4)),
                *[line_pool[-1]] * (n % 3),
                "",
                vary_formatting(line_pool[n % 4]),
            ]
        )
        for n in range(200)
    ]
    texts = with_edge_case_texts(
        [*texts, "\n".join(line_pool * 300), *["y" * 40] * 4, *["z" * 40] * 5]
    )
    duplicate_row = [row for row in texts.items() if row[1] == "y" * 40][-1]
    docs = documents(spark, [*texts.items(), duplicate_row, (None, "z" * 40)])

    bitmaps = line_keep_bitmaps(docs, keep_largest_id=owner is max)
    line_counts = {
        doc_id: (text or "").count("\n") + 1 for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            line_counts[doc_id],
            line_counts[doc_id] - len(kept_lines),
            "\n".join(kept_lines),
        )
        for doc_id, kept_lines in brute_force.deduplicate_lines(
            texts, 40, 5, owner
        ).items()
    ]
    assert_rows_equal(bitmaps.drop("keep"), [row[:3] for row in expected])
    assert_rows_equal(
        apply_keep_bitmaps(docs, bitmaps),
        [*expected, (duplicate_row[0], 1, 0, "y" * 40), (None, 1, 0, "z" * 40)],
    )


def test_bitmap_run_length_encodes_kept_lines(spark):
    docs = documents(spark, [(1, "ad\na\nb\nad\nad\nc"), (2, "ad")])
    bitmaps = line_keep_bitmaps(docs, min_length=2, min_documents=2)
    assert_rows_equal(
        bitmaps.select("doc_id", "keep.start", "keep.length"),
        [(1, [1, 5], [2, 1]), (2, [0], [1])],
    )


def test_near_duplicates_are_grouped_transitively(spark, chance, monkeypatch):
    words = generate_text(chance, 700).split()
    revisions = []
    for _ in range(60):
        words[chance.randrange(len(words))] = generate_text(chance, 1, "bb")
        revisions.append(" ".join(words))
    other_texts = [
        revisions[0].upper(),
        "two  words",
        generate_text(chance, 70_000),
        *(generate_text(chance, 50) for _ in range(20)),
    ]
    texts = with_edge_case_texts([*revisions, *revisions[:3] * 10, *other_texts])
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    groups = brute_force.cluster_fingerprints(fingerprints, 2)
    assert len(set(groups.values())) < len(set(fingerprints.values()))

    min_id = min(texts)
    docs = documents(
        spark, [*texts.items(), (min_id, texts[min_id]), (None, texts[min_id])]
    )
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in to_sorted_rows(simhash_groups(docs))
    ]
    extra_rows = [(doc_id, fingerprints[min_id], min_id) for doc_id in (min_id, None)]
    assert_rows_equal(
        actual,
        [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in texts]
        + extra_rows,
    )

    # Limit the edges per task to force groups to be merged across tasks.
    monkeypatch.setattr("quoteloom.llm.simhash.LINKS_PER_TASK", 2)
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(doc_id, texts[doc_id]) for doc_id in set(groups.values())],
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, chance):
    first, second, third, fourth, fifth = (generate_text(chance, 80) for _ in range(5))
    expected = [(1, first), (2, second), (2, third), (None, fourth), (None, fifth)]
    docs = documents(
        spark, [*expected, (2, first), (2, second), (None, third), (None, fourth)]
    )
    assert_rows_equal(drop_near_duplicates(docs).select("doc_id", "text"), expected)


def get_broadcast_joins(spark, chance, monkeypatch, operator):
    """Return the key and type of each broadcast join planned for a SimHash operator at Spark's default threshold."""
    plans, original_settle = [], simhash.settle

    def record_plan(df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_settle(df, **options)

    monkeypatch.setattr(simhash, "settle", record_plan)
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert (
            record_plan(
                operator(
                    documents(
                        spark, [(n, generate_text(chance, 40)) for n in range(50)]
                    )
                )
            ).count()
            == 50
        )
    return set(
        re.findall(r"BroadcastHashJoin \[(\w+)#.*\], (\w+), Build", "".join(plans))
    )


def test_drop_near_duplicates_does_not_broadcast_fingerprints(
    spark, chance, monkeypatch
):
    assert (
        get_broadcast_joins(spark, chance, monkeypatch, drop_near_duplicates)
        <= HOT_SIGNATURE_JOINS
    )


def test_simhash_groups_does_not_broadcast_fingerprints(spark, chance, monkeypatch):
    assert (
        get_broadcast_joins(spark, chance, monkeypatch, simhash_groups)
        <= HOT_SIGNATURE_JOINS
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(2, 1_000), (2, 3), (3, 3), (1, 1)]
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, chance, max_distance, bucket_limit
):
    centres = [chance.getrandbits(64) for _ in range(6)]
    bits = [0, 1, 2, 3, 30, 31, 32, 33, 40, 50, 61, 62, 63]
    variants = {
        centre ^ sum(1 << bit for bit in chance.sample(bits, n % 6))
        for centre in centres
        for n in range(25)
    }
    fingerprints = [value - 2**63 for value in variants]
    edges = to_sorted_rows(
        near_duplicate_edges(
            table(spark, zip(fingerprints), "fingerprint BIGINT"),
            max_distance,
            bucket_limit,
        )
    )

    assert all(((src ^ dst) % 2**64).bit_count() <= max_distance for src, dst in edges)
    components = {value: value for value in fingerprints}
    for src, dst in edges:
        low, high = sorted([components[src], components[dst]])
        components = {
            value: low if label == high else label
            for value, label in components.items()
        }
    assert components == brute_force.cluster_fingerprints(
        {value: value for value in fingerprints}, max_distance
    )
