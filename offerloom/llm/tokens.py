"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from offerloom.functions.arrays import to_list_array, to_numpy
from offerloom.llm.batches import portions, to_binary
from offerloom.llm.documents import text_or_empty
from offerloom.llm.words import Words

BATCH_BYTES = 2**24

_STRINGS_PER_BATCH = 4_096

# A plain word is a sequence of Latin-1 letters with at most one trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[.,;:!?]?$"
_PROBE_TEXT = (
    f" One, two;\tthree's\n\n4 5.  <é> {_LETTERS}. {_LETTERS[::-1]}: so! Why? \r\n"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer with its end-of-text token id and vocabulary size."""

    tokenizer: Tokenizer
    end_id: int
    n_ids: int

    @classmethod
    def load(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer file, which only needs to exist on the driver."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, end_id, max(end_id, *tokenizer.get_vocab().values()) + 1)

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.n_ids - 1)


class Encoder:
    """Encodes texts without special tokens and appends the end-of-text id to each.

    A tokenizer that discards whitespace encodes a word independently of its context, so each
    distinct word in a batch is encoded once. Most of the remaining cost is normalisation and
    pre-tokenisation, which for plain words reduce to a per-character mapping, so plain words are
    mapped and passed directly to the tokenizer's model. If this fast path changes the ids of a
    probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.tokenizer
        self._dtype = vocabulary.dtype
        self._end = np.array(vocabulary.end_id, self._dtype).tobytes()
        self._spellings = pa.array(
            [self._spelling(chr(code_point)) for code_point in range(256)]
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        self._works_by_word = self._by_word(probe) == self._by_text(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as binary in the vocabulary's dtype."""
        ids = self._by_word(texts) if self._works_by_word else self._by_text(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _by_text(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return self._packed(encode(text).ids for text in _iter_strings(texts))

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        is_plain = to_numpy(
            pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        )
        plain_words = words.vocabulary.filter(is_plain)
        other_words = words.vocabulary.filter(~is_plain)
        ids = pa.concat_arrays(
            [self._by_model(plain_words), self._by_text(other_words)]
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return _gather_and_concat(ids.take(indices), words.codes, words.sizes)

    def _by_model(self, plain_words: pa.Array) -> pa.Array:
        latin1_bytes = "".join(_iter_strings(plain_words)).encode("latin-1")
        lengths = to_numpy(pc.utf8_length(plain_words))
        pre_tokens = Words.of(
            _gather_and_concat(
                self._spellings, np.frombuffer(latin1_bytes, np.uint8), lengths
            )
        )
        token_lists = map(
            self._tokenizer.model.tokenize, _iter_strings(pre_tokens.vocabulary)
        )
        ids = self._packed([token.id for token in tokens] for tokens in token_lists)
        return _gather_and_concat(ids, pre_tokens.codes, pre_tokens.sizes)

    def _spelling(self, character: str) -> str:
        """Normalise and pre-tokenise a character; non-letters get a space to start a new pre-token."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalised = normaliser.normalize_str(character) if normaliser else character
        if pre_tokenizer:
            normalised = "".join(
                pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalised)
            )
        return normalised if character in _LETTERS else f" {normalised}"

    def _packed(self, id_lists: Iterator[list[int]]) -> pa.Array:
        sizes, ids = array("q"), array(self._dtype.char)
        for id_list in id_lists:
            sizes.append(len(id_list))
            ids.fromlist(id_list)
        return to_binary(np.array(sizes), np.array(ids))


def tokenise(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``; null or empty text yields only the end id."""
    # Broadcast so workers reuse the tokenizer across tasks; each new instance would leak its cache.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        vocabulary.tokenizer
    )
    end_id = vocabulary.end_id
    n_ids = vocabulary.n_ids

    @arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(tokenizer_broadcast.value, end_id, n_ids))
        for texts in batches:
            for chunk in portions(
                pa.record_batch({"text": texts}), "text", BATCH_BYTES
            ):
                yield encoder.encode(chunk["text"])

    return documents.select("doc_id", encode_texts(text_or_empty()).alias("ids"))


def _gather_and_concat(
    dictionary: pa.Array, codes: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Look up ``codes`` in ``dictionary`` and concatenate the values in groups of ``sizes``."""
    return pc.binary_join(
        to_list_array(sizes, dictionary.take(codes)), pa.scalar("", dictionary.type)
    )


def _iter_strings(strings: pa.Array) -> Iterator[str]:
    return chain.from_iterable(
        to_numpy(strings.slice(start, _STRINGS_PER_BATCH))
        for start in range(0, len(strings), _STRINGS_PER_BATCH)
    )
