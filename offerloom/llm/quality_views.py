"""Feature extraction for the two document views used by the quality classifiers.

The content view covers word frequencies, word shapes and repetition. The metadata view has no
lexical features, only the page's origin, size and layout. Every feature lies in 0..1 and is
quantised to one byte.
"""

import string
import zlib

import numpy as np
import pyarrow as pa

from offerloom.functions.arrays import to_numpy
from offerloom.llm.batches import from_binary, to_binary
from offerloom.llm.words import Words, count_unique

WORD_BUCKETS = 256
MAX_WORD_BYTES = 15
SOURCE_BUCKETS = 32
LANGUAGE_BUCKETS = 8

# Unlisted bytes, such as those of non-ASCII characters, fall into a final catch-all class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".",
    "!?",
    ",;:'\"()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES)
                if chr(byte) in chars
            ),
            _N_BYTE_CLASSES - 1,
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Added to the denominator of each ratio so that very short texts do not produce extreme values.
_SMOOTHING_WORDS = 5
_SMOOTHING_BYTES = 30


def extract_content_features(texts: pa.Array) -> pa.Array:
    """Encode each text's frequencies of hashed words, word shapes, word lengths and repeats."""
    words = Words.of(texts)
    n_texts = len(words.sizes)
    lengths, vocab_bytes = from_binary(words.vocabulary.cast(pa.binary()), np.uint8)
    ends = np.cumsum(lengths)
    shapes = (
        _BYTE_TO_CLASS[vocab_bytes[ends - lengths]] * _N_BYTE_CLASSES
        + _BYTE_TO_CLASS[vocab_bytes[ends - 1]]
    )
    lengths = np.minimum(lengths, MAX_WORD_BYTES)
    text_word_keys = words.owners << 32 | words.codes
    counts = [
        _histograms(words.owners, words.hashes() % WORD_BUCKETS, n_texts, WORD_BUCKETS),
        _histograms(words.owners, shapes[words.codes], n_texts, _N_BYTE_CLASSES**2),
        _histograms(words.owners, lengths[words.codes], n_texts, MAX_WORD_BYTES + 1),
        np.bincount(
            words.owners[1:][text_word_keys[1:] == text_word_keys[:-1]],
            minlength=n_texts,
        ),
        words.sizes
        - np.bincount(count_unique(text_word_keys)[0] >> 32, minlength=n_texts),
    ]
    return _encode_features(
        np.sqrt(np.column_stack(counts) / (words.sizes + _SMOOTHING_WORDS)[:, None])
    )


def extract_metadata_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array
) -> pa.Array:
    """Encode each text's source, language, size, line length, byte classes and compressibility."""
    binary_texts = texts.cast(pa.binary())
    sizes, text_bytes = from_binary(binary_texts, np.uint8)
    text_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    class_counts = _histograms(
        text_indices, _BYTE_TO_CLASS[text_bytes], len(sizes), _N_BYTE_CLASSES
    )
    n_lines = class_counts[:, _BYTE_TO_CLASS[ord("\n")]] + 1
    codec = pa.Codec("lz4_raw")
    bytes_saved = sizes - np.array(
        [codec.compress(text).size for text in to_numpy(binary_texts)]
    )
    features = [
        _hashed_one_hot(sources, SOURCE_BUCKETS),
        _hashed_one_hot(languages, LANGUAGE_BUCKETS),
        np.log2(1 + sizes) / 24,
        np.log2(1 + sizes / n_lines) / 16,
        np.sqrt(class_counts / (sizes + _SMOOTHING_BYTES)[:, None]),
        bytes_saved / (sizes + _SMOOTHING_BYTES),
    ]
    return _encode_features(np.column_stack(features))


def decode_features(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode a non-empty column of either view into a matrix with one row per document."""
    return from_binary(encoded, np.uint8)[1].reshape(len(encoded), -1) / np.float32(255)


def _encode_features(features: np.ndarray) -> pa.Array:
    quantised = np.rint(255 * np.clip(features, 0, 1)).astype(np.uint8)
    return to_binary(np.full(len(quantised), quantised.shape[1]), quantised.ravel())


def _histograms(
    row_indices: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(row_indices * n_bins + bins, minlength=n_rows * n_bins).reshape(
        -1, n_bins
    )


def _hashed_one_hot(values: pa.Array, n_buckets: int) -> np.ndarray:
    buckets = [zlib.crc32(value.encode()) % n_buckets for value in to_numpy(values)]
    return np.eye(n_buckets)[buckets]
