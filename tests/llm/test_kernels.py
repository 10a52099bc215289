"""The array code that runs inside tasks, against its definitions."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quoteloom.llm import arrays, rans
from quoteloom.llm.decontamination import longest_common_subsequence
from quoteloom.llm.fm_index import FMIndex
from quoteloom.llm.suffix_array import COVER, PERIOD, SuffixSorter
from quoteloom.llm.tokenizing import BatchTokenizer
from tests.llm.brute_force import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS

thorough_settings = settings(max_examples=150, deadline=None)

repetitive_bytes = st.lists(
    st.tuples(
        st.sampled_from([b"\x00", b"a", b"ab", b"\xff\x00", b"abc" * 9]),
        st.integers(1, 90),
    ),
    max_size=6,
).map(lambda runs: b"".join(unit * count for unit, count in runs)[:900])

tricky_text = st.lists(
    st.sampled_from(
        [*" \n\t'sdtlAz1.,!é×\u00a0\u2003\u2019漢😀\x1c", "<|endoftext|>", "  "]
    )
).map("".join)


@thorough_settings
@given(st.lists(st.none() | tricky_text | st.text(), max_size=5))
def test_words_are_split_numbered_and_hashed_by_their_bytes(texts):
    words = arrays.Texts.of(pa.array(["skipped", *texts], pa.string()).slice(1)).words()
    numbers, vocabulary = words.numbered()
    found = [word.decode() for word in vocabulary.take(numbers).to_pylist()]
    assert found == [word for text in texts for word in split_words(text)]
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(found, words.hashes(), strict=True)))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


def test_the_cover_holds_every_difference():
    assert {(first - second) % PERIOD for first in COVER for second in COVER} == set(
        range(PERIOD)
    )


@thorough_settings
@given(repetitive_bytes, st.sampled_from([20, 64, 10_000]), st.integers(1, 3))
def test_the_buckets_make_up_the_suffix_array(text, bucket_size, step):
    suffixes = np.arange(0, len(text), step)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        suffixes, bucket_size
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        suffixes, key=lambda start: text[start:]
    )


def test_buckets_stay_small_when_all_suffixes_tie():
    buckets = list(
        SuffixSorter(np.full(50_000, 7, np.uint8)).sorted_buckets(
            np.arange(50_000), 1_000
        )
    )
    assert np.concatenate(buckets).tolist() == list(reversed(range(50_000)))
    assert max(map(len, buckets)) < 3_000


@thorough_settings
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 1, 2, 5]), max_size=40),
        min_size=1,
        max_size=4,
    ),
    st.lists(st.integers(0, 8) | st.integers(0, 1), max_size=30),
    st.integers(1, 2),
)
def test_matching_statistics_are_the_longest_matches(texts, query, occurrences):
    def count(stretch):
        return sum(
            text[start : start + len(stretch)] == stretch
            for text in texts
            for start in range(len(text))
        )

    index = FMIndex(
        np.array(sum(texts, []), np.int32),
        arrays.lengths_to_offsets([len(text) for text in texts]),
    )
    lengths, _ = index.matching_statistics(
        np.array(query, np.int32), np.arange(len(query) + 1), 6, occurrences
    )
    assert lengths.tolist() == [
        sum(
            count(query[end - length : end]) >= occurrences
            for length in range(1, min(end, 6) + 1)
        )
        for end in range(len(query) + 1)
    ]


def test_the_index_is_smaller_than_its_packed_text():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.7, 200_000), 1_000) - 1
    assert (
        FMIndex(symbols, np.array([0, len(symbols)])).nbytes
        < 0.75 * len(symbols) * 10 / 8
    )


@thorough_settings
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_the_common_subsequence_agrees_with_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        above, row = row, [0]
        for place, other in enumerate(second):
            row.append(
                above[place] + 1 if word == other else max(above[place + 1], row[-1])
            )
    assert longest_common_subsequence(first, second) == row[-1]


class TestBlocks:
    @staticmethod
    def coder_for(ids):
        return rans.Coder(rans.quantize(np.bincount(ids, minlength=3)))

    @thorough_settings
    @given(
        st.lists(st.sampled_from([0, 0, 0, 0, 9, 70_000]), max_size=300),
        st.integers(1, 40),
    )
    def test_a_block_decodes_to_its_ids(self, values, checkpoint_steps):
        ids = np.array(values, np.uint32)
        coder = self.coder_for(ids)
        assert coder.decode(coder.encode(ids, checkpoint_steps)).tolist() == values

    def test_a_block_is_near_the_entropy_and_can_be_entered_at_any_checkpoint(self):
        ids = np.minimum(np.random.default_rng(0).zipf(1.2, 1_200_003), 50_000)
        shares = np.unique(ids, return_counts=True)[1] / len(ids)
        coder = self.coder_for(ids)
        block = coder.encode(ids)
        assert 8 * len(block) < -1.04 * len(ids) * (shares * np.log2(shares)).sum()
        for start, stop in [
            (0, None),
            (524_287, 524_289),
            (1_048_576, None),
            (600_000, 600_000),
        ]:
            assert np.array_equal(coder.decode(block, start, stop), ids[start:stop])

    def test_damage_and_a_foreign_table_are_noticed(self):
        ids = np.arange(500) % 7
        coder = self.coder_for(ids)
        block = coder.encode(ids)
        # The damage is made up for the test.
        for place in random.Random(0).sample(range(len(block)), 30):
            with pytest.raises(rans.CorruptBlockError):
                coder.decode(
                    block[:place] + bytes([block[place] ^ 1]) + block[place + 1 :]
                )
        with pytest.raises(rans.CorruptBlockError, match="table"):
            self.coder_for(ids[:9]).decode(block)
        with pytest.raises(ValueError, match="frequency"):
            self.coder_for(np.array([0, 6])).encode(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokenizing_by_pieces_gives_the_ids_of_the_whole_text(tokenizer_file, name):
    definition = Path(tokenizer_file).with_name(name).read_text()
    whole = Tokenizer.from_str(definition)
    by_pieces = BatchTokenizer(definition)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | tricky_text | st.text(), max_size=4)
    )
    def check(texts):
        ids, offsets = by_pieces.encode(pa.array(texts, pa.string()))
        expected = [
            whole.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[offsets[row] : offsets[row + 1]].tolist() for row in range(len(texts))
        ] == expected

    check()
