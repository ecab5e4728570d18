"""Compress blocks of token ids with a static, interleaved range asymmetric numeral system (rANS).

Ids are assigned round-robin to independent coder states (lanes) that share one stream of 32-bit words
(Duda, 2013; Giesen, 2014). Each step is vectorized across lanes with NumPy. The block layout is little-endian:

    header       "rANS", number of ids (u64), number of lanes (u32)
    checkpoints  for each segment: position in the stream (u64), CRC-32 of its ids (u32), lane states (u64 each)
    stream       words emitted by the lanes during renormalization (u32 each)

A segment holds `SEGMENT_STEPS` ids per lane. It can be decoded and verified independently using
its checkpoint and the shared frequency table.
"""

import math
import struct
import zlib
from functools import cached_property
from typing import Self

import numpy as np

from burnish.llm.batches import offsets_of

SCALE_BITS = 20
SEGMENT_STEPS = 512
MAX_LANES = 1024

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sQI")
_WORD_BITS = 32
# Renormalization keeps each state between 2 ** 31 and 2 ** 63.
_STATE_LOWER_BOUND = 2**31


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails checksum verification."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def _checkpoint_type(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<i8"), ("crc32", "<u4"), ("states", "<i8", (n_lanes,))]
    )


class FrequencyTable:
    """Token frequencies quantized to 2 ** SCALE_BITS slots. All blocks of a corpus share one table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.int64)
        self._first_slot = offsets_of(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Build a table by normalizing the counts, giving every observed id at least one slot."""
        free_slots = 2**SCALE_BITS - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"a table has room for {2**SCALE_BITS} different ids")
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += 2**SCALE_BITS - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _slot_owner(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode the ids as one block. They are processed in reverse because rANS is last in, first out."""
        if not self.frequencies[ids].all():
            raise ValueError(
                "an id is missing from the frequency table; the texts changed after they were counted"
            )
        n_lanes = min(MAX_LANES, len(ids) // SEGMENT_STEPS + 1)
        segment_size = n_lanes * SEGMENT_STEPS
        checkpoints = np.zeros(
            math.ceil(len(ids) / segment_size), _checkpoint_type(n_lanes)
        )
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        chunks = []
        n_words = 0
        for start in reversed(range(0, len(ids), n_lanes)):
            step_ids = ids[start : start + n_lanes]
            state = states[: len(step_ids)]
            frequency = self.frequencies.take(step_ids)
            (renorm_lanes,) = (state >> (63 - SCALE_BITS) >= frequency).nonzero()
            chunks.append(state[renorm_lanes].astype("<u4").tobytes())
            n_words += len(renorm_lanes)
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << SCALE_BITS) + remainder + self._first_slot.take(step_ids)
            )
            if start % segment_size == 0:
                checkpoints[start // segment_size] = (
                    n_words,
                    ids_crc32(ids[start : start + segment_size]),
                    states,
                )
        checkpoints["position"] = n_words - checkpoints["position"]
        return b"".join(
            [
                _HEADER.pack(_MAGIC, len(ids), n_lanes),
                checkpoints.tobytes(),
                *reversed(chunks),
            ]
        )

    def _decode_segment(
        self, checkpoint: np.void, stream: np.ndarray, n_ids: int
    ) -> np.ndarray:
        ids = np.empty(n_ids, np.int32)
        states = checkpoint["states"].copy()
        position = int(checkpoint["position"])
        for start in range(0, n_ids, len(states)):
            state = states[: n_ids - start]
            slot = state & (2**SCALE_BITS - 1)
            step_ids = ids[start : start + len(state)] = self._slot_owner.take(slot)
            state[:] = (
                self.frequencies.take(step_ids) * (state >> SCALE_BITS)
                + slot
                - self._first_slot.take(step_ids)
            )
            (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | stream[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if ids_crc32(ids) != checkpoint["crc32"]:
            raise ValueError("wrong checksum")
        return ids

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return a block's ids in the range [start, stop), decoding only the segments that overlap it."""
        try:
            magic, n_ids, n_lanes = _HEADER.unpack_from(block)
            if magic != _MAGIC or not 0 < n_lanes <= MAX_LANES:
                raise ValueError("wrong header")
            segment_size, stop = n_lanes * SEGMENT_STEPS, (
                n_ids if stop is None else stop
            )
            checkpoints = np.frombuffer(
                block,
                _checkpoint_type(n_lanes),
                math.ceil(n_ids / segment_size),
                _HEADER.size,
            )
            stream = np.frombuffer(
                block, "<u4", offset=_HEADER.size + checkpoints.nbytes
            )
            segment_indices = range(
                start // segment_size, math.ceil(stop / segment_size)
            )
            segments = [
                self._decode_segment(
                    checkpoints[i], stream, min(segment_size, n_ids - i * segment_size)
                )
                for i in segment_indices
            ]
        except (ValueError, IndexError, struct.error) as error:
            raise CorruptBlockError(f"damaged token block: {error}") from error
        return np.concatenate([np.empty(0, np.int32), *segments])[
            start % segment_size :
        ][: stop - start]
