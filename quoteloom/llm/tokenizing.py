"""Batch encoding of texts into token ids with a tokenizer from the ``tokenizers`` library."""

from array import array
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from quoteloom.llm import arrays
from quoteloom.llm.arrays import Texts

# The cache uses 32 bytes per slot and 4 bytes per token id, about 100 MB in total.
CACHE_SLOT_BITS = 21
MAX_CACHED_IDS = 2**23

_KEY_BYTES = 24

_OTHER, _SPACE, _NEWLINE, _LETTER, _MARK, _VISIBLE, _LETTER_LEAD = range(7)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# UTF-8 lead bytes of accented Latin and Cyrillic letters. The only non-letters that share one are
# the multiplication and division signs, which are identified by their trailing bytes.
_LETTER_LEAD_BYTES = b"\xc3\xc4\xc5\xd0\xd1"
_MATH_SIGN_TRAIL_BYTES = b"\x97\xb7"


class BatchTokenizer:
    """Batch encoder that returns the same ids as encoding each full text without adding special tokens.

    Byte-level tokenizers encode words independently. For those, texts are split at guaranteed
    pre-tokenizer boundaries and only uncached pieces are encoded, which is many times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_pieces = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._byte_classes = bytes(map(_byte_class, range(256)))
        # Byte-level vocabularies map non-printable bytes to code points starting at 256.
        printable = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        replacements = iter(range(256, 512))
        self._spelling = np.array(
            [byte if byte in printable else next(replacements) for byte in range(256)],
            "<u2",
        )
        self._memo = _TokenCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        flat = Texts.of(texts)
        is_boundary = (
            self._safe_cuts(flat, texts)
            if self._by_pieces
            else np.zeros(len(flat.data) + 1, bool)
        )
        is_boundary[flat.offsets] = True
        pieces = Texts(flat.data, np.flatnonzero(is_boundary))

        keys = _cache_keys(pieces)
        starts, lengths = self._memo.recall(keys)
        misses = np.flatnonzero(lengths == 0)
        indices, distinct = arrays.dictionary_encode(
            arrays.binary_array(pieces.data, pieces.offsets).take(misses)
        )
        new_ids, new_offsets = self._encode_pieces(distinct)
        starts[misses] = self._memo.store(new_ids) + new_offsets[indices]
        lengths[misses] = np.diff(new_offsets)[indices]
        cacheable = misses[np.diff(pieces.offsets)[misses] < _KEY_BYTES]
        self._memo.note(keys[cacheable], starts[cacheable], lengths[cacheable])

        ids = self._memo.ids.take(arrays.ranges(starts, lengths))
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[
                np.searchsorted(pieces.offsets, flat.offsets)
            ],
        )

    def _safe_cuts(self, flat: Texts, texts: pa.Array) -> np.ndarray:
        """Return a mask of the byte positions where splitting does not change the tokenization.

        Splits fall before the last whitespace preceding a word (also after it if it is a newline),
        and between a letter and a following ASCII digit or punctuation mark.
        """
        classes = flat.translate(self._byte_classes)
        is_boundary = np.zeros(len(flat.data) + 1, bool)
        previous, current = classes[:-1], classes[1:]
        is_line_start = (previous == _NEWLINE) & (current >= _LETTER)
        is_boundary[:-2] = is_line_start | ((previous == _SPACE) & (current >= _LETTER))
        # Ignore the lookahead at each text's last byte, since the next byte belongs to another text.
        is_boundary[flat.offsets - 1] = False
        is_letter_end = previous == _LETTER
        is_sign_end = (flat.data[1:-1] == _MATH_SIGN_TRAIL_BYTES[0]) | (
            flat.data[1:-1] == _MATH_SIGN_TRAIL_BYTES[1]
        )
        is_letter_end[1:] |= (classes[:-2] == _LETTER_LEAD) & ~is_sign_end
        is_boundary[1:-1] |= is_line_start | (is_letter_end & (current == _MARK))
        # A split could fall inside an added token, so texts that contain one are not split.
        for row in np.flatnonzero(self._holds_added_token(texts)):
            is_boundary[flat.offsets[row] : flat.offsets[row + 1]] = False
        return is_boundary

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        batch_bytes = Texts.of(texts).data.tobytes()
        has_token = np.zeros(len(texts), bool)
        for token in self._added:
            if token.encode() in batch_bytes:
                has_token |= (
                    pc.match_substring(texts, token)
                    .fill_null(False)
                    .to_numpy(zero_copy_only=False)
                )
        return has_token

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # The pre-tokenizer never splits a letters-only word, so those go directly to the model.
        strings = pieces.cast(pa.large_string())
        flat = Texts.of(pieces)
        is_word = pc.match_substring_regex(strings, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & ~self._holds_added_token(strings) & self._by_pieces
        byte_level_text = self._spelling[flat.data].tobytes().decode("utf-16-le")
        offsets = flat.offsets.tolist()
        ids = array("I")
        id_offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        for i, is_plain_word in enumerate(is_word.tolist()):
            if is_plain_word:
                ids.extend(
                    map(get_id, tokenize(byte_level_text[offsets[i] : offsets[i + 1]]))
                )
            else:
                ids.extend(
                    self._tokenizer.encode(
                        strings[i].as_py(), add_special_tokens=False
                    ).ids
                )
            id_offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(id_offsets)


class _TokenCache:
    """Direct-mapped cache of token ids for short pieces. A slot collision evicts the existing entry."""

    def __init__(self):
        self._slots = np.zeros((2**CACHE_SLOT_BITS, 4), np.uint64)
        self.ids = np.empty(MAX_CACHED_IDS, np.uint32)
        self._used = 0

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's start offset in ``ids`` and its token count, which is zero on a cache miss."""
        if self._used > MAX_CACHED_IDS:
            self._slots[:], self._used = 0, 0
        entries = self._slots.take(_cache_slots(keys), axis=0)
        is_hit = (
            (entries[:, 0] == keys[:, 0])
            & (entries[:, 1] == keys[:, 1])
            & (entries[:, 2] == keys[:, 2])
        )
        packed_spans = entries[:, 3].view(np.int64) * is_hit
        return packed_spans >> 8, packed_spans & 255

    def store(self, ids: np.ndarray) -> int:
        """Append token ids to the ``ids`` buffer and return their start offset."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.resize(self.ids, self._used)
        self.ids[start : self._used] = ids
        return start

    def note(self, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        slots, first_indices = np.unique(_cache_slots(keys), return_index=True)
        self._slots[slots] = np.column_stack(
            [keys, (starts << 8 | lengths).view(np.uint64)]
        )[first_indices]


def _cache_keys(pieces: Texts) -> np.ndarray:
    """Pack each piece's leading bytes into three uint64 values, padded with 0xFF (never valid in UTF-8)."""
    padded = np.append(pieces.data, np.zeros(_KEY_BYTES, np.uint8))
    keys = np.ndarray(len(pieces.data), f"V{_KEY_BYTES}", padded, strides=(1,))[
        pieces.offsets[:-1]
    ]
    padding_masks = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 255, np.uint8)).view(
        np.uint64
    )
    keys = keys.view(np.uint64).reshape(-1, 3)
    keys |= padding_masks.take(np.diff(pieces.offsets), axis=0, mode="clip")
    return keys


def _cache_slots(keys: np.ndarray) -> np.ndarray:
    hashes = arrays.mix_bits(
        arrays.mix_bits(keys[:, 1] + (keys[:, 2] << np.uint64(7))) + keys[:, 0]
    )
    return (hashes >> np.uint64(64 - CACHE_SLOT_BITS)).view(np.int64)


def _byte_class(byte: int) -> int:
    if byte in b" \n":
        return _SPACE if byte == ord(" ") else _NEWLINE
    if 0x20 < byte < 0x7F:
        return _LETTER if chr(byte).isalpha() else _MARK
    if byte in _LETTER_LEAD_BYTES:
        return _LETTER_LEAD
    return (
        _VISIBLE if byte >= 0xC2 and byte not in _UNICODE_SPACE_LEAD_BYTES else _OTHER
    )
