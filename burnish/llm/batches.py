"""NumPy views of a batch of documents.

A batch's vocabulary is much smaller than its word count. Python code therefore runs once per distinct
word, and vectorized operations map the results back to the documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MISSES_PER_ENTRY = 50
_LONGEST_MEMO_WORD = 48


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_string_list(array: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class RaggedArray:
    """A variable-length list of numbers per row: row i holds `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> Self:
        """Build from an Arrow list array, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(zero_copy_only=False), offsets_of(lengths))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer `weights` by row, given one weight per value."""
        return np.diff(offsets_of(weights)[self.offsets])

    def where(self, mask: np.ndarray) -> Self:
        return RaggedArray(self.values[mask], offsets_of(mask)[self.offsets])

    def distinct(self) -> Self:
        """Sort and deduplicate each row's values, which must be non-negative."""
        stride = int(self.values.max(initial=0)) + 1
        row_bases = self.owners() * stride
        keys = np.sort(row_bases + self.values)
        return RaggedArray(
            (keys - row_bases).astype(self.values.dtype), self.offsets
        ).where(np.diff(keys, prepend=-1) > 0)

    def expand(self, lookup: Self) -> Self:
        """Replace each value v with all the values in row v of `lookup`."""
        gathered = RaggedArray.from_arrow(lookup.to_arrow().take(self.values))
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded strings: each row holds indices into a shared vocabulary."""

    codes: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def of(cls, strings: pa.Array, offsets: np.ndarray) -> Self:
        encoded = strings.dictionary_encode()
        return cls(RaggedArray(encoded.indices.to_numpy(), offsets), encoded.dictionary)

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Self:
        return cls.of(
            lists.flatten(), offsets_of(pc.list_value_length(lists).to_numpy())
        )

    def spread(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Map one value per vocabulary entry to every occurrence of that entry."""
        return vocabulary_values.to_numpy(zero_copy_only=False)[self.codes.values]

    def where(self, vocabulary_mask: pa.Array) -> Self:
        return EncodedWords(
            self.codes.where(self.spread(vocabulary_mask)), self.vocabulary
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = EncodedWords.from_lists(pc.ascii_split_whitespace(texts))
    return parts.where(pc.not_equal(parts.vocabulary, ""))


def extract_term_sets(
    texts: pa.Array, extract_terms: Callable[[str], Sequence[str]]
) -> EncodedWords:
    """Return the distinct terms of each text, using `extract_terms` to get the terms of each word."""
    words = split_words(texts)
    terms = EncodedWords.from_lists(
        pa.array(
            map(extract_terms, to_string_list(words.vocabulary)), pa.list_(pa.string())
        )
    )
    return EncodedWords(
        words.codes.distinct().expand(terms.codes).distinct(), terms.vocabulary
    )


class WordTokenCache:
    """Maps words to token IDs, caching about `capacity` entries (roughly 200 bytes each) across batches.

    `tokenize` takes a list of words and returns each word's IDs as the bytes of an int32 array. Frequent words
    appear early, so a full cache stops accepting entries. It is cleared only once misses far exceed its capacity.
    """

    def __init__(self, tokenize: Callable[[list[str]], Sequence[bytes]], capacity: int):
        self._convert, self._capacity = tokenize, capacity
        self._known: dict[str, bytes] = {}
        self._misses = 0

    def ids(self, words: EncodedWords) -> RaggedArray:
        """Return each row's token IDs, concatenated in word order."""
        if self._misses > _MISSES_PER_ENTRY * self._capacity:
            self._known, self._misses = {}, 0
        vocabulary = to_string_list(words.vocabulary)
        id_buffers = list(map(self._known.get, vocabulary))
        miss_indices = [
            i for i, id_buffer in enumerate(id_buffers) if id_buffer is None
        ]
        self._misses += len(miss_indices)
        for i, id_buffer in zip(
            miss_indices,
            self._convert([vocabulary[i] for i in miss_indices]),
            strict=True,
        ):
            id_buffers[i] = id_buffer
        if len(self._known) < self._capacity:
            self._known |= {
                vocabulary[i]: id_buffers[i]
                for i in miss_indices
                if len(vocabulary[i]) <= _LONGEST_MEMO_WORD
            }
        token_ids = np.frombuffer(b"".join(id_buffers), np.int32)
        lengths = (
            np.fromiter(map(len, id_buffers), np.int64, len(id_buffers))
            // token_ids.itemsize
        )
        return words.codes.expand(RaggedArray(token_ids, offsets_of(lengths)))
