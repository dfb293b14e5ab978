"""Batch tokenization that calls the tokenizer only once per distinct word."""

import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from yenbook.llm.arrow_texts import binary_array, flat_bytes

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 4096

# UTF-8 byte classes. _UNSPACED is the lead byte of a non-ASCII character that cannot be whitespace.
_LETTER, _UNSPACED, _MARK, _SPACE, _OTHER = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list((string.digits + string.punctuation).encode())] = _MARK
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _UNSPACED


class Encoder:
    """A caching encoder that exactly matches a ``tokenizers`` definition on full texts, adding no special tokens.

    Byte-level BPE never merges across word boundaries, so texts are split at unambiguous boundaries and each
    word's token ids are kept in a size-limited LRU cache. Texts are encoded without splitting if they contain an
    added token or the tokenizer is of another type.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cuts_words = _is_plain_byte_level(self._tokenizer)
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. Null is treated as empty."""
        texts = texts.fill_null("").cast(pa.large_binary())
        data, offsets = flat_bytes(texts)
        boundaries = self._cuts(texts, data, offsets)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flat_bytes(self._ids_of(words.dictionary).take(words.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words and len(data):
            byte_classes = _BYTE_CLASSES[data]
            before = byte_classes[:-1]
            after = byte_classes[1:]
            is_boundary[1:-1] = (before == _LETTER) & (after == _MARK)
            is_boundary[1:-1] |= ((before == _LETTER) | (before == _MARK)) & (
                after == _SPACE
            )
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & (after <= _UNSPACED)
            for token in self._added:
                for i in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[i] : offsets[i + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, moving them to the front of the cache and evicting LRU entries."""
        indices = pc.index_in(self._words, value_set=words)
        hits = indices.drop_null().to_numpy()
        is_unused = indices.is_null()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        ids = pa.concat_arrays(
            [
                self._ids.filter(pc.invert(is_unused)),
                *self._tokenized(words.take(misses)),
            ]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))
        all_words = pa.concat_arrays([words, self._words.filter(is_unused)])
        all_ids = pa.concat_arrays([ids, self._ids.filter(is_unused)])
        max_entries = (
            np.searchsorted(
                flat_bytes(all_words)[1] + flat_bytes(all_ids)[1], _CACHE_BYTES
            )
            - 1
        )
        self._words, self._ids = all_words[:max_entries], all_ids[:max_entries]
        return ids

    def _tokenized(self, words: pa.Array) -> list[pa.Array]:
        chunks = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            ids = [
                self._tokenizer.encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
                for word in batch
            ]
            chunks.append(
                binary_array(
                    np.fromiter(chain.from_iterable(ids), ID_TYPE),
                    np.cumsum([0, *map(len, ids)]),
                )
            )
        return chunks


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    return Encoder(definition)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    return (
        splits_words
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )
