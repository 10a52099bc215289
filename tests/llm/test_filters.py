"""Tests for quality rules, language identification, URL filtering and decontamination."""

import math
import string
import subprocess
import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from quoteloom.llm import latent
from quoteloom.llm.boosting import BoostingParams
from quoteloom.llm.corpus import broadcast
from quoteloom.llm.decontamination import LeakRules, drop_leaks, find_leaks, flag_leaks
from quoteloom.llm.language_id import (
    LanguageModel,
    codewords,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from quoteloom.llm.quality import (
    REFERENCE_SCHEMA,
    assess_quality,
    jensen_shannon,
    language_references,
)
from quoteloom.llm.queries import URL_RULES
from quoteloom.llm.url_filter import character_entropy, filter_urls, train_url_model
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import assert_rows_equal, to_sorted_rows, table


class TestQuality:
    def test_base_counts_and_thresholds(self, spark, chance):
        distinct_words = [f"w{n}" for n in range(40)]
        texts = [
            *EDGE_CASE_TEXTS,
            " ".join(distinct_words[:9]),
            " ".join(distinct_words[:10]),
            " ".join([*"abcde", *distinct_words, *"abcde"]),
            " ".join([*"abcde", *distinct_words[1:], *"abcde"]),
            "a a a a a",
            "a a a a a a",
            "x\n\nx\n \n \nx \nx\r\n#*$%&|<>@é",
            generate_text(chance, 100_000),
        ]
        rows = [*enumerate(texts), (None, "no id"), (0, None)]
        counts = [(doc_id, *brute_force.base_counts(text)) for doc_id, text in rows]
        failure_flags = [row[1] < 10 or 100 * row[5] > 20 * row[1] for row in counts]
        assert failure_flags[len(EDGE_CASE_TEXTS) :][:4] == [True, False, False, True]
        actual = assess_quality(
            documents(spark, rows), references=table(spark, [], REFERENCE_SCHEMA)
        )
        assert_rows_equal(
            actual,
            [
                (*row, failed, not failed, None, None, None)
                for row, failed in zip(counts, failure_flags, strict=True)
            ],
        )

    def test_divergence_filter_rejects_corrupted_text_and_keeps_prose(
        self, spark, chance
    ):
        def generate_corrupted_text(corrupt_word, n_words=200):
            return " ".join(
                filter(None, map(corrupt_word, generate_text(chance, n_words).split()))
            )

        clean = [
            (generate_text(chance, chance.randrange(30, 400), lang), lang)
            for lang in SYLLABLES
            for _ in range(40)
        ]
        mislabelled = [
            (generate_text(chance, 200, "cc"), "aa"),
            (generate_corrupted_text(str.upper, 10)[:79], "aa"),
        ]
        corrupted = [
            generate_corrupted_text(lambda word: f"{word}###"),
            generate_corrupted_text(lambda word: f"{word.upper()}!!"),
            generate_corrupted_text(lambda word: word * (len(word) > 3)),
            generate_corrupted_text(lambda word: str(chance.randrange(10**6))),
        ]
        rows = [
            (n, *row)
            for n, row in enumerate(
                [
                    *clean,
                    *mislabelled,
                    *((text, "aa") for text in corrupted),
                    (None, None),
                ]
            )
        ]
        actual = assess_quality(documents(spark, rows)).orderBy("doc_id").collect()
        *accepted, short_doc = actual[: -len(corrupted) - 1]
        assert [(row.kept, row.reference_lang) for row in accepted] == [
            (True, lang) for _, lang in clean
        ] + [(True, "cc")]
        assert (
            short_doc.kept,
            short_doc.character_distance,
            short_doc.word_distance,
        ) == (True, None, None)
        assert [
            (row.base_failed, row.kept) for row in actual[-len(corrupted) - 1 : -1]
        ] == [(False, False)] * len(corrupted)

    def test_references_store_frequencies_of_common_and_remaining_words(self, spark):
        rows = [
            (1, "The cat, the dog.", "en"),
            (2, "the dog ran off", "en"),
            (3, "1 2", None),
            (4, " ", "blank"),
        ]
        english, digits = (
            language_references(documents(spark, rows), common_words=2)
            .orderBy("lang")
            .collect()
        )
        assert (english.lang, english.words, english.word_shares) == (
            "en",
            ["dog", "the"],
            [2 / 8, 3 / 8, 3 / 8],
        )
        assert (digits.lang, digits.words, digits.word_shares) == ("und", [], [1.0])
        assert digits.class_shares == pytest.approx(
            [1 / 3, 0, 0, 0, 2 / 3, 0, 0, 0, 0, 0], abs=1e-3
        )

    def test_batching_references_does_not_change_result(self, spark, chance):
        labelled = [
            (generate_text(chance, 150, lang), lang)
            for lang in SYLLABLES
            for _ in range(5)
        ]
        relabelled = [(text, "zz") for text, lang in labelled if lang == "aa"]
        docs = documents(
            spark,
            [
                (n % 7 or None, *row)
                for n, row in enumerate([*labelled, *relabelled, *zip(EDGE_CASE_TEXTS)])
            ],
        )
        references = language_references(docs)
        unbatched = assess_quality(docs, references).toArrow()
        assert set(unbatched["reference_lang"].drop_null().to_pylist()) == set(
            SYLLABLES
        )
        assert_rows_equal(
            assess_quality(docs, references, references_at_once=2),
            to_sorted_rows(unbatched),
        )

    def test_jensen_shannon_distance_of_known_distributions(self):
        distances = jensen_shannon(
            np.array([[7, 0], [0, 3], [2, 2]]), np.array([1.0, 0.0])
        )
        assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


class TestLanguages:
    @pytest.mark.parametrize(
        ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (40, 15)]
    )
    def test_codewords_meet_minimum_hamming_distance(self, languages, distance):
        codebook = codewords(languages)
        assert (
            min((first != second).sum() for first, second in combinations(codebook, 2))
            >= distance
        )
        assert (abs(codebook.sum(axis=0)) < languages).all()

    def test_corrects_single_bit_errors_and_downweights_unreliable_bits(self):
        codebook = codewords(4)
        model = LanguageModel(
            list("abcd"), codebook, np.zeros((7, 1)), np.full(codebook.shape, 1 / 7)
        )
        assert (
            model.losses(3.0 * codebook[2] * (1 - 2 * np.eye(7))).argmin(axis=1) == 2
        ).all()

        flipped_bits = np.flatnonzero(codebook[2] != codebook[1])[:2]
        ambiguous_scores = 3.0 * codebook[2:3]
        ambiguous_scores[:, flipped_bits] *= -1
        assert model.losses(ambiguous_scores)[0, 1] == pytest.approx(
            model.losses(ambiguous_scores)[0, 2]
        )
        model.reliability[2, flipped_bits] /= 2
        assert model.losses(ambiguous_scores).argmin() == 2

    def test_identifies_unseen_documents_using_only_their_full_text(
        self, spark, chance
    ):
        labelled = [
            (None, generate_text(chance, 80, lang), lang)
            for lang in SYLLABLES
            for _ in range(40)
        ]
        edge_cases = [(1, None, "aa"), (1, "12", "digits"), (2, "no label", None)]
        model = train_language_model(
            documents(spark, labelled + edge_cases), texts_per_language=25
        )
        assert model.languages == list(SYLLABLES)

        unseen = [
            (generate_text(chance, 12, lang).title(), lang)
            for lang in SYLLABLES
            for _ in range(20)
        ]
        unseen.append(
            (
                f"{generate_text(chance, 2_000, 'aa')} {generate_text(chance, 60_000, 'bb')}",
                "bb",
            )
        )
        texts = [text for text, _ in unseen] + [
            "漢字",
            None,
            "",
            "12 + 34 😀",
            unseen[0][0],
        ]
        docs = documents(spark, [(n, text, "wrong") for n, text in enumerate(texts)])
        predictions = (
            identify_languages(docs, model)
            .orderBy("doc_id")
            .select("lang_pred", "ambiguous", "score")
            .collect()
        )
        assert [row[:2] for row in predictions[: len(unseen)]] == [
            (lang, False) for _, lang in unseen
        ]
        assert all(0.5 < row.score <= 1 for row in predictions[: len(unseen)])
        assert predictions[-5].ambiguous and predictions[-5].lang_pred in SYLLABLES
        assert predictions[-4:] == [("und", True, 0.0)] * 3 + predictions[:1]
        assert drop_unidentified(docs, model).count() == len(unseen) + 1

    def test_learns_noisy_labels_without_affecting_other_languages(self, spark, chance):
        labelled = [
            (None, generate_text(chance, 40, lang), lang)
            for lang in SYLLABLES
            for _ in range(5)
        ]
        docs = documents(
            spark,
            labelled
            + [(n, generate_text(chance, 20, "bb"), f"a{n}") for n in range(600)],
        )
        model = train_language_model(docs)
        assert model.languages == sorted([*SYLLABLES, *(f"a{n}" for n in range(600))])
        predictions = identify_languages(
            docs.filter("lang IN ('aa', 'cc')"), model
        ).select("lang", "lang_pred", "ambiguous")
        assert_rows_equal(predictions, [("aa", "aa", False), ("cc", "cc", False)] * 5)

    def test_identifies_and_keeps_hundreds_of_languages(self, spark, chance):
        # Synthetic languages with a vocabulary of twelve random words each.
        vocabularies = {
            f"l{n}": [
                "".join(chance.choices(string.ascii_lowercase, k=6)) for _ in range(12)
            ]
            for n in range(600)
        }
        train_docs, test_docs = (
            documents(
                spark,
                [
                    (None, " ".join(chance.choices(words, k=80)), lang)
                    for lang, words in vocabularies.items()
                ],
            )
            for _ in range(2)
        )
        model = train_language_model(train_docs)
        n_correct = (
            identify_languages(test_docs, model).filter("lang_pred = lang").count()
        )
        assert (n_correct, drop_unidentified(test_docs, model).count()) == (600, 600)

    def test_broadcast_model_unpickles_without_package_installed(self, spark):
        broadcast_model = broadcast(
            spark,
            LanguageModel(
                ["aa", "bb"], codewords(2), np.zeros((1, 1)), np.ones((2, 1))
            ),
        )
        load_script = "import pickle, sys; sys.modules['quoteloom'] = None; pickle.load(open(sys.argv[1], 'rb')).languages"
        subprocess.run(
            [sys.executable, "-c", load_script, broadcast_model._path], check=True
        )

    @pytest.mark.parametrize(
        ("labels", "expected"), [([], ("und", 0.0)), (["aa"], ("aa", 1.0))]
    )
    def test_fewer_than_two_languages(self, spark, labels, expected):
        model = train_language_model(
            documents(spark, [(0, "text", lang) for lang in labels])
        )
        assert_rows_equal(
            identify_languages(documents(spark, [(0, "any")]), model).select(
                "lang_pred", "score"
            ),
            [expected],
        )


class TestUrls:
    # All URLs are synthetic test data.
    def test_longest_matching_rule_takes_precedence(self, spark):
        hosts = [
            "com",
            "Example.COM",
            "a.www.example.com",
            "wwwexample.com",
            "xcom",
            "a.net",
            "a.net:80",
            "É.org",
            "",
        ]
        paths = [
            "",
            "/",
            "/en",
            "/en/x?y=/es/",
            "/EN/",
            "?/en/",
            "#/fr/",
            "/fr/#a",
            "/es/\n",
        ]
        urls = [f"https://{host}{path}" for host in hosts for path in paths]
        urls += [
            None,
            "",
            "example.com/en/",
            "://",
            "a?b=http://x.net/es/",
            "x://a.org/://b.com/",
            "x://a.com/" + "é" * 50_000,
        ]
        pages = table(
            spark,
            [(n % 90 or None, url) for n, url in enumerate(urls * 2)],
            "page_id BIGINT, url STRING",
        )
        pages = pages.withColumns(
            dict.fromkeys(["host", "rule", "blocked", "suffix"], lit(0))
        )
        untrained_model = train_url_model(
            table(spark, [(None, True), ("x://y", None)], "url STRING, blocked BOOLEAN")
        )

        expected = [
            (n % 90 or None, *brute_force.match_url_rule(url, URL_RULES))
            for n, url in enumerate(urls * 2)
        ]
        actual = filter_urls(pages, URL_RULES, untrained_model)
        assert_rows_equal(
            actual, [(*row, URL_RULES.get(row[3], "allow"), 0.5) for row in expected]
        )

    def test_boosted_trees_classify_unseen_urls(self, spark, chance):
        def generate_labelled_url():
            name = generate_text(chance, 1)
            suffix = chance.choice(["org", "edu", "com"])
            query = chance.choice(["", "?p=2"])
            category = chance.choice(
                ["random host", "tracking", "bad suffix", *["fine"] * 3]
            )
            if category == "random host":
                name = "".join(
                    chance.choices(string.ascii_lowercase + string.digits * 2, k=14)
                )
            elif category == "tracking":
                query = "?a=b&c=d&e=f&g=h"
            elif category == "bad suffix":
                suffix = chance.choice(["top", "xyz"])
            return (
                f"https://{name}.{suffix}/{generate_text(chance, 2).replace(' ', '/')}{query}",
                category != "fine",
            )

        labelled = table(
            spark,
            [generate_labelled_url() for _ in range(1_500)],
            "url STRING, blocked BOOLEAN",
        )
        model = train_url_model(
            labelled, max_training_urls=600, settings=BoostingParams(trees=4)
        )
        unseen = [(n, *generate_labelled_url()) for n in range(300)]
        pages = table(spark, unseen, "page_id BIGINT, url STRING, blocked BOOLEAN")
        verdicts = dict(
            to_sorted_rows(filter_urls(pages, {}, model).select("page_id", "verdict"))
        )
        assert sum(
            (verdicts[n] == "block") == blocked for n, _, blocked in unseen
        ) >= 0.97 * len(unseen)

    def test_character_entropy(self, spark):
        texts = table(
            spark, zip(["", "aaaa", "abab", "a😀bc", "abaca😀ab"]), "text STRING"
        )
        assert_rows_equal(
            texts.select(character_entropy(col("text"))),
            zip([0.0, 0.0, 1.0, 2.0, 1.75]),
        )


class TestDecontamination:
    BENCHMARK = "item_id BIGINT, text STRING, answer STRING"

    @staticmethod
    def reworded(rng, text, fraction):
        """Return the text with the given fraction of its words randomly replaced."""
        words = text.split()
        for index in rng.sample(range(len(words)), round(fraction * len(words))):
            words[index] = generate_text(rng, 1)
        return " ".join(words)

    def test_detects_verbatim_and_paraphrased_leaks_and_keeps_clean_documents(
        self, spark, chance
    ):
        def pad_with_text(passage, max_words=150):
            return f"{generate_text(chance, chance.randrange(max_words))} {passage} {generate_text(chance, chance.randrange(max_words))}"

        items = [
            generate_text(chance, chance.choice([15, 25, 60, 200])) for _ in range(40)
        ]
        transforms = [
            str,
            lambda text: f"“{text.upper().replace(' ', ', ')}”",
            lambda text: self.reworded(chance, text, 0.15),
        ]
        contaminated = [
            (n, pad_with_text(transforms[n % 3](item), 60_000 if n == 0 else 150))
            for n, item in enumerate(items)
        ]
        reordered_item = " ".join(sorted(max(items, key=len).split()))
        clean = list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    reordered_item,
                    "ta ke",
                    *(pad_with_text("") for _ in range(300)),
                ],
                100,
            )
        )
        docs = documents(
            spark, [*contaminated, contaminated[1], (None, items[2]), *clean]
        )
        edge_case_items = [
            (0, items[0], None),
            (77, items[3], None),
            (78, None, None),
            (None, "", ""),
            (79, "ta ke", None),
        ]
        benchmark = table(
            spark,
            [*((n, item, None) for n, item in enumerate(items)), *edge_case_items],
            self.BENCHMARK,
        )

        expected = [
            *((n, True, n) for n in [*range(40), 1]),
            (None, True, 2),
            *((n, False, None) for n, _ in clean),
        ]
        assert_rows_equal(
            flag_leaks(docs, benchmark).select("doc_id", "contaminated", "item_id"),
            expected,
        )
        assert_rows_equal(drop_leaks(docs, benchmark).select("doc_id", "text"), clean)

    def test_keeps_clean_document_sharing_id_with_contaminated_document(
        self, spark, chance
    ):
        item = generate_text(chance, 40)
        clean = [(doc_id, generate_text(chance, 200)) for doc_id in (1, None, 2)]
        docs = documents(spark, [(1, item), (None, item), *clean])
        decontaminated = drop_leaks(
            docs, table(spark, [(0, item, None)], self.BENCHMARK)
        )
        assert decontaminated.columns == docs.columns
        assert_rows_equal(decontaminated.select("doc_id", "text"), clean)

    def test_latent_search_recall_against_exhaustive_search(self, spark, chance):
        items = [
            (n, generate_text(chance, chance.randrange(12, 70)), None)
            for n in range(150)
        ]
        texts = [
            f"{generate_text(chance, n % 40)} {self.reworded(chance, text, 0.25)} {generate_text(chance, 20)}"
            for n, text, _ in items
        ]
        docs = documents(spark, enumerate(texts))
        benchmark = table(spark, items, self.BENCHMARK)
        exhaustive = {
            row[:2]
            for row in to_sorted_rows(
                find_leaks(docs, benchmark, LeakRules(min_cosine=-1))
            )
        }
        actual = {
            row[:2]
            for row in to_sorted_rows(find_leaks(docs, benchmark, block_bytes=20_000))
        }
        assert actual <= exhaustive and len(actual) >= 0.95 * len(exhaustive) > 130

    def test_detects_all_short_items_from_large_benchmark(self, spark, chance):
        items = [
            (n, generate_text(chance, chance.randrange(8, 25)), None)
            for n in range(5_000)
        ]
        texts = [
            f"{generate_text(chance, 20 + n % 16)} {text} {generate_text(chance, 30)}"
            for n, text, _ in items[:1_000]
        ]
        leaks = find_leaks(
            documents(spark, enumerate(texts)), table(spark, items, self.BENCHMARK)
        )
        assert leaks.filter("doc_id = item_id AND lcs_share = 1").count() == len(texts)

    def test_cosine_threshold_does_not_miss_paraphrased_items(self, spark, chance):
        items = [
            (
                n,
                generate_text(chance, chance.randrange(8, 70)),
                generate_text(chance, n % 3),
            )
            for n in range(80)
        ]
        texts = [
            f"{generate_text(chance, n)} {self.reworded(chance, text, 0.35)} {generate_text(chance, n % 50)}"
            for n, text, _ in items
        ]
        docs = documents(spark, enumerate(texts))
        benchmark = table(spark, items, self.BENCHMARK)
        exhaustive = sorted(
            to_sorted_rows(find_leaks(docs, benchmark, LeakRules(min_cosine=-1)))
        )
        assert len(exhaustive) > 60
        assert np.array(
            sorted(to_sorted_rows(find_leaks(docs, benchmark)))
        ) == pytest.approx(np.array(exhaustive), abs=1e-4)

    def test_loose_paraphrase_is_flagged_only_with_matching_answer(self, spark, chance):
        question = [f"q{n}" for n in range(20)]
        answer = "forty two"
        paraphrase = " ".join(question[10:] + question[:10])
        docs = documents(
            spark,
            enumerate(
                [
                    f"{paraphrase} It is Forty-two.",
                    f"{paraphrase} unknown",
                    generate_text(chance, 500),
                ]
            ),
        )
        leaks = find_leaks(
            docs, table(spark, [(5, " ".join(question), answer)], self.BENCHMARK)
        )
        assert_rows_equal(leaks.drop("cosine"), [(0, 5, 0.5, True)])

    def test_latent_space_matches_exact_svd(self, spark, chance):
        texts = [
            generate_text(chance, 30, lang) for lang in SYLLABLES for _ in range(3)
        ] * 4 + ["ta ta ke"] * 9
        queries = documents(spark, enumerate(texts))
        space = latent.fit_latent_space(
            queries, queries, dimensions=4, corpus_passages=0
        )
        hashes, offsets = latent.word_hashes(pa.array(texts))
        idf = space.vocabulary.idf
        term_counts = np.array(
            [
                np.bincount(terms, minlength=len(idf))
                for terms in np.split(space.vocabulary.terms(hashes), offsets[1:-1])
            ]
        )
        tfidf = (
            term_counts * idf / np.linalg.norm(term_counts * idf, axis=1, keepdims=True)
        )
        singular_values = np.linalg.norm(
            tfidf[:, 1:] @ (space.term_vectors[1:] / idf[1:, None]), axis=0
        )
        assert singular_values == pytest.approx(
            np.linalg.svd(tfidf, compute_uv=False)[:4], rel=1e-4
        )

    def test_latent_space_is_fitted_on_all_corpus_passages(
        self, spark, chance, monkeypatch
    ):
        words = [f"w{n}" for n in range(24)]
        items = [" ".join(words[start : start + 6]) for start in range(13)]
        texts = [
            " ".join(chance.choices(chance.sample(words, 4), k=chance.randrange(120)))
            for _ in range(300)
        ]
        monkeypatch.setattr(latent, "_PASSAGES_AT_ONCE", 50)
        corpus = documents(spark, enumerate([*texts, None]))
        queries = documents(spark, enumerate(items))
        space = latent.fit_latent_space(
            corpus, queries, dimensions=4, corpus_passages=20
        )
        idf = space.vocabulary.idf

        def compute_normalized_tfidf(texts):
            hashes, offsets = latent.word_hashes(pa.array(texts))
            passages = [
                terms[start : start + 2 * latent.STRIDE]
                for terms in filter(
                    len, np.split(space.vocabulary.terms(hashes), offsets[1:-1])
                )
                for start in range(0, max(len(terms) - latent.STRIDE, 1), latent.STRIDE)
            ]
            tfidf = (
                np.array([np.bincount(terms, minlength=len(idf)) for terms in passages])
                * idf
            )
            return tfidf / np.maximum(
                np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-12
            )

        item_tfidf = compute_normalized_tfidf(items)
        corpus_tfidf = compute_normalized_tfidf(texts)
        exact_components = np.linalg.svd(
            np.vstack(
                [
                    item_tfidf,
                    corpus_tfidf * math.sqrt(len(item_tfidf) / len(corpus_tfidf)),
                ]
            ),
            full_matrices=False,
        ).Vh
        similarities = exact_components[:4, 1:] @ (
            space.term_vectors[1:] / idf[1:, None]
        )
        assert np.abs(similarities) == pytest.approx(np.eye(4), abs=1e-4)
