"""Encode texts as token ids using a `tokenizers` vocabulary.

Token ids are packed into binary values of little-endian unsigned 32-bit integers, which Spark can shuffle, slice
and checksum far more efficiently than arrays.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Limit the cache to about 130 MB per Python worker. Words beyond either limit are re-encoded instead of cached.
_WORD_CACHE_SIZE = 900_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = "\x01"
_PROBE_TEXT = " It's 42,\tso:  two\r\nwords.\x0b\x0cEnd "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file readable by every executor, and the end-of-document token id.

    Set `by_word` if the tokenizer discards whitespace and encodes each word independently. Each distinct word is
    then encoded only once, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def largest_id(self) -> int:
        return max(self.end_id, *_tokenizer(self.path).get_vocab().values())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Encode each text without special tokens and append the end id. Texts must be non-null."""
        end_token = np.array([self.end_id], ID_TYPE).tobytes()
        if self.by_word:
            return (
                ids + end_token for ids in _get_word_encoder(self.path).encode(texts)
            )
        return (
            _encode(_tokenizer(self.path), text).tobytes() + end_token
            for text in _as_bytes(texts)
        )


class _WordEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        self._divider = _encode(tokenizer, _WORD_SEPARATOR.encode())
        if list(self.encode(pa.array([_PROBE_TEXT]))) != [
            _encode(tokenizer, _PROBE_TEXT.encode()).tobytes()
        ]:
            raise ValueError(
                "this tokenizer depends on white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        word_ids = pa.array(
            self._look_up(_as_bytes(words.dictionary)), pa.large_binary()
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, word_ids.take(words.indices)
        )
        return iter(
            _as_bytes(pc.binary_join(ids_per_text, pa.scalar(b"", pa.large_binary())))
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        word_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(word_ids) if ids is None]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            for index, ids in zip(
                indices, self._encode_words([words[index] for index in indices])
            ):
                word_ids[index] = ids
        cacheable = (
            (words[index], word_ids[index])
            for index in cache_misses
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES
        )
        self._known.update(islice(cacheable, _WORD_CACHE_SIZE - len(self._known)))
        return word_ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode separator-joined words in one call, falling back to one call per word if the separator is ambiguous."""
        ids = _encode(self._tokenizer, f" {_WORD_SEPARATOR} ".encode().join(words))
        separator_indices = np.flatnonzero(np.isin(ids, self._divider)).tolist()
        if len(self._divider) != 1 or len(separator_indices) != len(words) - 1:
            return [_encode(self._tokenizer, word).tobytes() for word in words]
        packed, width = ids.tobytes(), ID_TYPE.itemsize
        return [
            packed[(left + 1) * width : right * width]
            for left, right in pairwise([-1, *separator_indices, len(ids)])
        ]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _get_word_encoder(path: str) -> _WordEncoder:
    return _WordEncoder(_tokenizer(path))


def _encode(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast(
        [text.decode(errors="replace")], add_special_tokens=False
    )
    return np.array(encoding.ids, ID_TYPE)


def _as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
