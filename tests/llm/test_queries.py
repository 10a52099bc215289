"""Test the production queries and the pipeline on the provided corpus and on empty tables."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quoteloom.llm import queries
from quoteloom.llm.__main__ import main
from quoteloom.llm.corpus import SCHEMAS, settle
from quoteloom.llm.queries import QUERIES
from quoteloom.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import make_arrow_table, assert_rows_equal, to_sorted_rows


def read_input_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def sha256_hex(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def find_contaminated_ids(texts, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", (text or "").lower()))

    items = [normalize(row["text"]) for row in read_input_rows(data_dir, "benchmark")]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, items))
    }


@pytest.fixture(scope="module")
def result_of(spark, small_data):
    """Return a column selector for query results. Queries run concurrently because one leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(
                lambda run_query: run_query(spark, small_data).toArrow(), query
            )
            for query in QUERIES
        }
    return lambda query, *columns: to_sorted_rows(
        futures[query].result().select(columns)
    )


def test_quality_verdicts(result_of, given_texts, small_data):
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (doc_id, *brute_force.base_counts(text)) for doc_id, text in given_texts.items()
    ]
    assert_rows_equal(
        result_of(queries.quality_verdicts, "doc_id", *count_columns), expected
    )

    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(small_data, "labels")
    }
    verdicts = result_of(queries.quality_verdicts, "doc_id", "base_failed", "kept")
    confusion_matrix = Counter(
        (labels.get(doc_id), is_kept)
        for doc_id, failed, is_kept in verdicts
        if not failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    )


def test_shared_line_removal(result_of, given_texts):
    expected = [
        (doc_id, sha256_hex("\n".join(kept_lines)))
        for doc_id, kept_lines in brute_force.deduplicate_lines(
            given_texts, 40, 5
        ).items()
    ]
    assert_rows_equal(
        result_of(queries.shared_line_removal, "doc_id", "kept_sha256"), expected
    )


def test_benchmark_leaks(result_of, given_texts, small_data):
    contaminated_ids = find_contaminated_ids(given_texts, small_data)
    assert contaminated_ids
    expected = [(doc_id, doc_id in contaminated_ids) for doc_id in given_texts]
    assert_rows_equal(
        result_of(queries.benchmark_leaks, "doc_id", "contaminated"), expected
    )


def test_repeated_byte_removal(result_of, given_texts):
    expected = [
        (doc_id, spans, sha256_hex(kept_bytes))
        for doc_id, (kept_bytes, spans) in brute_force.deduplicate_byte_spans(
            given_texts, 400
        ).items()
    ]
    assert_rows_equal(
        result_of(queries.repeated_byte_removal, "doc_id", "n_spans", "kept_sha256"),
        expected,
    )


def test_url_verdicts(result_of, small_data):
    actual = result_of(
        queries.url_verdicts,
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
    )
    pages = read_input_rows(small_data, "pages")
    expected = [
        (page["page_id"], *brute_force.match_url_rule(page["url"], queries.URL_RULES))
        for page in pages
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    for *_, rule, verdict, probability in actual:
        assert verdict == queries.URL_RULES.get(
            rule, "block" if probability > 0.5 else "allow"
        )


def test_token_export(result_of, given_texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    start = 0
    for doc_id, text in sorted(given_texts.items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_rows_equal(
        result_of(queries.token_export, "doc_id", "start", "n_tokens", "ids_crc32"),
        expected,
    )


def test_language_predictions(result_of, given_docs):
    predictions = result_of(
        queries.language_predictions, "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(given_docs)
    ]
    assert (
        np.mean(
            [
                lang == given_docs[doc_id]["lang"]
                for doc_id, held_out, lang in predictions
                if held_out
            ]
        )
        >= 0.97
    )


def test_near_duplicate_groups(result_of, given_texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in given_texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in brute_force.cluster_fingerprints(fingerprints, 2).items()
    ]
    assert_rows_equal(
        result_of(
            queries.near_duplicate_groups, "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )


def test_repeated_word_removal(result_of, given_texts):
    expected = [
        (doc_id, sha256_hex(kept_text))
        for doc_id, kept_text in brute_force.deduplicate_word_spans(
            given_texts, 20
        ).items()
    ]
    assert_rows_equal(
        result_of(queries.repeated_word_removal, "doc_id", "kept_sha256"), expected
    )


def test_source_mix(result_of, given_docs):
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    actual = result_of(queries.source_mix, "doc_id", "size", "target", "taken")
    for doc_id, size, target, sampled_words in actual:
        assert sampled_words in (0, size, 2 * size)
        source = given_docs[doc_id]["source"]
        sizes[source], sampled_sizes[source], targets[source] = (
            sizes[source] + size,
            sampled_sizes[source] + sampled_words,
            target,
        )
    assert targets == pytest.approx(
        brute_force.source_targets(sizes, (5, 2, 1), 1.5, 2)
    )
    for source, target in targets.items():
        max_doc_size = max(
            size
            for doc_id, size, *_ in actual
            if given_docs[doc_id]["source"] == source
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2


def test_cli_writes_query_result(spark, small_data, given_docs, folder):
    main(["shared_line_removal", small_data, f"{folder}/result"])
    assert spark.read.parquet(f"{folder}/result").count() == len(given_docs)


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), table_path(str(tmp_path), name))
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = pool.map(
            lambda query: len(query(spark, str(tmp_path)).collect()),
            [corpus_pipeline.run, *QUERIES],
        )
    assert set(counts) == {0}


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, given_docs, small_data, tokenizer_file
):
    rows = [tuple(row.values()) for row in given_docs.values()]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 10_000),
        rows[3],
        (None, *rows[4][1:]),
        (20_000, rows[5][1] * 300),
    ]
    docs = documents(spark, rows + edge_cases)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, small_data))
        outputs.append(docs)
    assert all(output.columns == corpus_pipeline.COLUMNS for output in outputs[:-1])
    identified, deduplicated, decontaminated, mixed = (
        to_sorted_rows(output.select("doc_id", "text")) for output in outputs[:-1]
    )

    assert given_docs.keys() <= dict(identified).keys()
    assert all(any(map(str.isalpha, text)) for _, text in identified)
    fingerprints = {
        doc_id: brute_force.fingerprint(text)
        for doc_id, text in identified
        if doc_id is not None
    }
    assert [doc_id for doc_id, _ in deduplicated] == sorted(
        set(brute_force.cluster_fingerprints(fingerprints, 2).values())
    )
    assert dict(decontaminated).keys() == dict(
        deduplicated
    ).keys() - find_contaminated_ids(dict(deduplicated), small_data)
    assert set(mixed) < set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_counts = [
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False)) + 1)
        for doc_id, text in mixed
    ]
    assert_rows_equal(outputs[-1].select("doc_id", "n_tokens"), token_counts)
