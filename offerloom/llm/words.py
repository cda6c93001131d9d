"""Split a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offerloom.functions.arrays import to_numpy
from offerloom.llm.batches import portions

# Splitting copies its input several times, so it runs on small chunks.
_SPLIT_BYTES = 2**19


@dataclass(frozen=True)
class Words:
    """The flattened words of several texts, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        chunks = portions(pa.record_batch({"text": texts}), "text", _SPLIT_BYTES)
        word_lists = pa.chunked_array(
            [_split_words(chunk["text"]) for chunk in chunks], pa.list_(texts.type)
        )
        sizes = to_numpy(pc.list_value_length(word_lists).fill_null(0)).astype(np.int64)
        encoded = pc.list_flatten(word_lists).dictionary_encode().combine_chunks()
        return cls(encoded.dictionary, to_numpy(encoded.indices), sizes)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each word that is stable across batches."""
        distinct_words = to_numpy(self.vocabulary.cast(pa.binary()))
        return np.fromiter(map(xxhash.xxh32_intdigest, distinct_words), np.uint32)[
            self.codes
        ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and their counts."""
    return np.unique(keys, return_counts=True)


def _split_words(texts: pa.Array) -> pa.Array:
    """Split each text into words, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
