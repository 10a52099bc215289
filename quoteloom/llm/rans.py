"""Block compression of token ids with a static range asymmetric numeral system (rANS).

See Duda, "Asymmetric Numeral Systems" (2013) and Giesen, "Interleaved Entropy Coders" (2014). Token
``i`` of a block is assigned to lane ``i % lanes``. All lanes have 64-bit states and share one stream of
32-bit words, so each step is vectorized across lanes. The block layout is little-endian:

- header: ``RANS``, the frequency table's CRC-32, the token count, the lane count and the number of
  tokens between checkpoints;
- one checkpoint per segment: its offset in the word stream, the CRC-32 of its ids, and every lane's state;
- the word stream;
- the CRC-32 of all the above.

Decoding a block requires only the shared frequency table, and each segment can be decoded independently.
"""

import struct
import zlib

import numpy as np

from quoteloom.llm import arrays

MAGIC = b"RANS"
SCALE_BITS = 20
MAX_LANES = 1024
CHECKPOINT_STEPS = 512

_HEADER = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MIN_STATE = np.uint64(2**32)
_SCALE = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check or was encoded with a different frequency table."""


def crc32_of_ids(ids: np.ndarray) -> int:
    """Return the CRC-32 of ``ids`` serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def quantize(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** SCALE_BITS``, with at least 1 per observed token."""
    is_observed = counts > 0
    remaining_slots = 2**SCALE_BITS - int(is_observed.sum())
    if remaining_slots < 0:
        raise ValueError(f"more than {2**SCALE_BITS} different tokens")
    frequencies = is_observed + np.floor(
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += 2**SCALE_BITS - frequencies.sum()
    return frequencies


class Coder:
    """Encodes and decodes blocks using a frequency table from :func:`quantize`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._below = arrays.lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        tokens = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._token_of_slot = np.repeat(tokens, frequencies)
        self._table_checksum = crc32_of_ids(frequencies)

    def encode(
        self, ids: np.ndarray, checkpoint_steps: int = CHECKPOINT_STEPS
    ) -> bytes:
        # Each lane adds eight bytes per checkpoint, so use fewer lanes for small blocks.
        lanes = min(max(-(-len(ids) // checkpoint_steps), 1), MAX_LANES)
        segment_size = lanes * checkpoint_steps
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_type(lanes))
        states, chunks = np.full(lanes, _MIN_STATE), []
        for segment in reversed(range(len(checkpoints))):
            segment_tokens = ids[segment * segment_size : (segment + 1) * segment_size]
            chunks.insert(0, self._push(segment_tokens, states))
            checkpoints[segment] = (0, crc32_of_ids(segment_tokens), states)
        checkpoints["position"] = arrays.lengths_to_offsets(
            [len(words) for words in chunks]
        )[:-1]
        header = struct.pack(
            _HEADER, MAGIC, self._table_checksum, len(ids), lanes, segment_size
        )
        body = b"".join(
            [header, checkpoints.tobytes(), *[words.tobytes() for words in chunks]]
        )
        return body + struct.pack("<I", zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``, resuming from the nearest preceding checkpoint."""
        if len(block) < _HEADER_BYTES + 4 or block[-4:] != struct.pack(
            "<I", zlib.crc32(memoryview(block)[:-4])
        ):
            raise CorruptBlockError("the block's bytes do not match their checksum")
        magic, table_checksum, n_tokens, lanes, segment_size = struct.unpack_from(
            _HEADER, block
        )
        if (magic, table_checksum) != (MAGIC, self._table_checksum):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        checkpoints = np.frombuffer(
            block, _checkpoint_type(lanes), -(-n_tokens // segment_size), _HEADER_BYTES
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        stop = n_tokens if stop is None else min(stop, n_tokens)
        chunks = [np.zeros(0, np.uint32)]
        for segment in range(start // segment_size, -(-stop // segment_size)):
            position, checksum, states = checkpoints[segment]
            segment_start = segment * segment_size
            ids = self._pop(
                min(segment_size, n_tokens - segment_start),
                states.astype(np.uint64),
                words[position:],
            )
            if crc32_of_ids(ids) != checksum:
                raise CorruptBlockError(
                    f"the ids of segment {segment} do not match their checksum"
                )
            chunks.append(ids[max(start - segment_start, 0) : stop - segment_start])
        return np.concatenate(chunks)

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode ``ids`` in reverse, updating ``states`` in place. Return the emitted words in decoding order."""
        frequencies = self._frequencies.take(ids)
        cumulative = self._below.take(ids)
        if not frequencies.all():
            raise ValueError("a token has no frequency in the table")
        emitted = []
        for start in reversed(range(0, len(ids), len(states))):
            frequency = frequencies[start : start + len(states)]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(
                state >> np.uint64(64 - SCALE_BITS) >= frequency
            )
            emitted.append(state[renorm_lanes])
            state[renorm_lanes] = emitted[-1] >> _WORD
            quotient = state // frequency
            state += (
                (quotient << _SCALE)
                - quotient * frequency
                + cumulative[start : start + len(states)]
            )
        return np.concatenate(emitted[::-1]).astype("<u4")

    def _pop(self, count: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        ids, position = np.empty(count, np.uint32), 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & np.uint64(2**SCALE_BITS - 1)
            tokens = self._token_of_slot.take(slot.view(np.int64)).astype(np.intp)
            ids[start : start + len(state)] = tokens
            state[:] = (
                self._frequencies.take(tokens) * (state >> _SCALE)
                + slot
                - self._below.take(tokens)
            )
            renorm_lanes = np.flatnonzero(state < _MIN_STATE)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD
                | words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        return ids


def _checkpoint_type(lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )
