"""Tests for source mixing and the token store."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quoteloom.llm.mixing import mix, plan_mix
from quoteloom.llm.token_store import read_tokens, write_tokens
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_texts,
)
from tests.support import assert_rows_equal


def test_exponentially_tilted_sampling_meets_source_targets(spark, chance):
    doc_counts = {
        "hot": 900,
        "": 80,
        "Z": 300,
        "a": 10,
        "é": 200,
        "\uffff": 150,
        "😀": 400,
        "~": 100,
        None: 250,
    }
    source_texts = [
        ("w " * int(chance.lognormvariate(3, 1)), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    edge_cases = [
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        ("w " * 50_000, "hot"),
    ]
    rows = [
        (n, text, None, source)
        for n, (text, source) in enumerate(source_texts + edge_cases)
    ]
    rows += [*rows[:20], (None, "no id here", None, "Z")]
    docs = documents(spark, rows)
    plan_rows = plan_mix(docs, (5, 2, 1), 1.1, 2).collect()
    assert_rows_equal([row[:4] for row in plan_rows], rows)

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row["size"] == len(brute_force.split_words(row.text))
        assert math.floor(row.rate) <= row.copies <= 2
        rows_by_source[row.source].append(row)
    exceeds_rate_ceiling = [
        row.copies > math.ceil(row.rate) for row in plan_rows if row.source != "hot"
    ]
    assert np.mean(exceeds_rate_ceiling) < 0.01
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = brute_force.source_targets(sizes, (5, 2, 1), 1.1, 2)
    assert {
        (target > sizes[source]) + (target == 2 * sizes[source])
        for source, target in targets.items()
    } == {0, 1, 2}
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert sum(row.rate * row["size"] for row in source_rows) == pytest.approx(
            targets[source], rel=1e-5
        )
        shortfall = targets[source] - sum(
            row.copies * row["size"] for row in source_rows
        )
        cannot_reduce_shortfall = shortfall > 0 and all(
            row.copies == 2 or row["size"] > 2 * shortfall
            for row in source_rows
            if row["size"]
        )
        assert abs(shortfall) <= 0.01 * targets[source] or cannot_reduce_shortfall
        tilts = [
            math.log(row.rate) / row["size"]
            for row in source_rows
            if row["size"] and 1e-100 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))

    mixed = mix(docs.repartition(7), (5, 2, 1), 1.1, 2)
    assert mixed.columns == docs.columns
    assert_rows_equal(
        mixed.select("doc_id", "size"),
        [(row.doc_id, "x") for row in plan_rows for _ in range(row.copies)],
    )


def test_plan_mix_caps_volume_at_max_copies(spark):
    docs = documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    assert_rows_equal(
        plan_mix(docs, [1], volume=9, max_copies=3).select("target", "copies"),
        [(6.0, 3), (3.0, 3)],
    )
    with pytest.raises(ValueError, match="positive"):
        plan_mix(docs, [1, 0])


def test_token_store_contains_all_rows_in_doc_id_order(
    spark, chance, folder, tokenizer_file
):
    texts = with_edge_case_texts(
        [
            generate_text(chance, 30_000, "cc"),
            *(generate_text(chance, n, "bb") for n in range(150)),
        ]
    )
    rows = [*texts.items(), (5, "twice"), (5, "twice"), (5, "same id"), (None, "no id")]
    write_tokens(
        documents(spark, rows),
        f"{folder}/store",
        tokenizer_file,
        end_id=60_000,
        block_tokens=5_000,
    )
    stored = read_tokens(spark, f"{folder}/store").orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 60_000)
        for doc_id, text in rows
    ]
    assert Counter((row.doc_id, *row.ids) for row in stored) == Counter(expected)
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([len(row.ids) for row in stored[:-1]]),
    ]
    assert all(
        (row.n_tokens, row.ids_crc32)
        == (len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        for row in stored
    )

    blocks = spark.read.parquet(f"{folder}/store/blocks").collect()
    assert len(blocks) > 5 and sum(len(row.block) for row in blocks) < sum(
        row.n_tokens for row in stored
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(documents(spark, []), f"{folder}/store", tokenizer_file, end_id=2)
