"""Convert text to token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from courtledger.llm import arrays
from courtledger.llm.documents import add_text_columns

# Use large chunks, because the cached words are rehashed for every chunk of text.
_PIECE_BYTES = 64 << 20
_ENCODE_BATCH_BYTES = 16 << 10
_MEMO_WORDS = 1_500_000

# Words in varied contexts, used to check whether tokenization is context-independent.
_PROBE_TEXT = (
    " The  cat's\ttoy,\nthe\r\n\ncat\x0b12 345\x0c?! ... d'été ́a 日本 語 New York - x "
)

# A plain word consists of Latin letters followed by optional trailing punctuation.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = "!#$%&*,.:;?"


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets."""
    ids, lengths = [np.empty(0, np.uint32)], []
    for chunk in arrays.iter_chunks(texts, _ENCODE_BATCH_BYTES):
        encodings = tokenizer.encode_batch_fast(
            chunk.to_pylist(), add_special_tokens=False
        )
        rows = [encoding.ids for encoding in encodings]
        lengths.extend(map(len, rows))
        ids.append(np.fromiter(chain.from_iterable(rows), np.uint32))
    return np.concatenate(ids), arrays.lengths_to_offsets(lengths)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words and per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    word_mask = arrays.non_whitespace_mask(data)
    starts, stops = arrays.find_word_spans(word_mask, offsets)
    words = arrays.to_binary_array(
        data[word_mask], arrays.lengths_to_offsets(stops - starts)
    )
    return words.view(pa.string()), np.searchsorted(starts, offsets)


class _WordEncoder:
    """Encodes single words, with a fast path that sends plain words directly to the model.

    The fast path skips the alignment and offset tracking that dominates a full tokenizer call. It
    is enabled only if both paths produce the same ids for a probe of every plain-word character.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._spelling = {
            ord(char): self._spelled(char) for char in _LETTERS + _PUNCTUATION
        }
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = [
            *_LETTERS,
            _LETTERS,
            _LETTERS[::-1] + _PUNCTUATION,
            *(f"Word{s * 2}" for s in _PUNCTUATION),
        ]
        fast = self._encode_plain(pa.array(probe))
        full = _encode(tokenizer, pa.array(probe))
        has_plain_added = any(
            not token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens
        )
        self._direct = np.array_equal(fast[0], full[0]) and not has_plain_added

    def _spelled(self, char: str) -> str:
        """Return a character after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(char) if normalizer is not None else char
        if pre_tokenizer is None:
            return text
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        model = self._tokenizer.model
        char_map = self._spelling
        ids, offsets = array("I"), array("q", [0])
        chunks = (
            chunk.to_numpy(zero_copy_only=False) for chunk in arrays.iter_chunks(words)
        )
        for word in chain.from_iterable(chunks):
            stem = word.rstrip(_PUNCTUATION)
            for part in (stem, word[len(stem) :]):
                if part:
                    ids.fromlist(
                        [token.id for token in model.tokenize(part.translate(char_map))]
                    )
            offsets.append(len(ids))
        return np.asarray(ids, np.uint32), np.asarray(offsets, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets."""
        if not self._direct:
            return _encode(self._tokenizer, words)
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_ids, plain_offsets = self._encode_plain(words.filter(is_plain))
        other_ids, other_offsets = _encode(self._tokenizer, words.filter(~is_plain))
        lengths = np.empty(len(words), np.int64)
        lengths[is_plain], lengths[~is_plain] = np.diff(plain_offsets), np.diff(
            other_offsets
        )
        ids = np.empty(lengths.sum(), np.uint32)
        plain_id_mask = np.repeat(is_plain, lengths)
        ids[plain_id_mask], ids[~plain_id_mask] = plain_ids, other_ids
        return ids, arrays.lengths_to_offsets(lengths)


class _WordCache:
    """Encodes each distinct word once and stores the results in a bounded cache."""

    def __init__(self, tokenizer: Tokenizer):
        self._encoder = _WordEncoder(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = _encode(tokenizer, self._words)

    def _number(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Add new words to the dictionary and return each chunk's word indices and text offsets."""
        words, offsets = zip(*map(_split_words, arrays.iter_chunks(texts)), strict=True)
        # Cached words come first so their dictionary indices stay stable.
        encoded = (
            pa.chunked_array([self._words, *words]).dictionary_encode().combine_chunks()
        )
        splits = np.cumsum([len(self._words), *map(len, words)])
        self._words = encoded.dictionary
        return list(
            zip(
                np.split(encoded.indices.to_numpy(), splits)[1:-1], offsets, strict=True
            )
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and offsets for each chunk of texts."""
        chunks = self._number(texts)
        pa.default_memory_pool().release_unused()
        new_ids, new_offsets = self._encoder.encode(
            self._words[len(self._bounds) - 1 :]
        )
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate([self._bounds, len(self._ids) + new_offsets[1:]])
        self._words, self._bounds = (
            self._words[:_MEMO_WORDS],
            offsets[: _MEMO_WORDS + 1],
        )
        self._ids = ids[: self._bounds[-1]]
        for word_indices, text_offsets in chunks:
            starts = offsets[word_indices]
            stops = offsets[1:][word_indices]
            yield ids[arrays.concat_ranges(starts, stops)], arrays.lengths_to_offsets(
                stops - starts
            )[text_offsets]


class _Encoder:
    """Wraps a loaded tokenizer, using a word cache if tokenization is context-independent."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = vocabulary.load()
        self._memo = _WordCache(self._tokenizer) if self._works_by_word() else None

    def _works_by_word(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(re.search(r"\s", token.content) for token in added_tokens):
            return False
        full_text = pa.array([_PROBE_TEXT])
        words = pa.array(_PROBE_TEXT.split())
        return np.array_equal(
            *(_encode(self._tokenizer, texts)[0] for texts in (full_text, words))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks = (
            self._memo.encode(texts)
            if self._memo
            else [_encode(self._tokenizer, texts)]
        )
        end_id = self._vocabulary.end_id
        dtype = self._vocabulary.dtype
        packed = []
        for ids, offsets in chunks:
            terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            packed.append(
                arrays.to_binary_array(
                    terminated_ids, offsets + np.arange(len(offsets))
                )
            )
        return pa.concat_arrays(packed)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer ``definition`` with its end-of-document id and vocabulary size."""

    definition: str
    end_id: int
    size: int
    specials_as_text: bool

    @classmethod
    def from_file(
        cls, path: str, end_id: int, specials_as_text: bool = False
    ) -> Vocabulary:
        """Read a tokenizer file, which only needs to be accessible from the driver.

        With ``specials_as_text``, special token strings in the input are encoded as ordinary text,
        so no input can produce a special token's id.
        """
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, max_id + 1, specials_as_text)

    @property
    def dtype(self) -> str:
        """The narrowest little-endian NumPy type that holds every id."""
        return "<u2" if self.size <= 1 << 16 else "<u4"

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return tokenizer


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a binary ``ids`` column with each full text's token ids and the end-of-document id.

    Ids are packed as ``vocabulary.dtype``. Null or empty text produces only the end-of-document id.
    """
    # Workers retain broadcast values between tasks, so this dict caches one encoder per worker.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> list[pa.Array]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = _Encoder(vocabulary)
        return [worker_cache.value["encoder"].encode(texts)]

    return add_text_columns(docs, encode, "ids binary", _PIECE_BYTES)
