"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pinpost.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_byte_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
EOS_TOKEN_ID = 1
DEFAULT_VOCABULARY = "word_bpe_49k.json"

_WORD_CACHE_SIZE = 1_000_000
_WORD_BATCH_SIZE = 2_000
_OTHER, _SPACE, _LETTER, _STOP = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b".,!?:;#$%&*")] = _STOP
_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LATIN1_WORD_PATTERN = f"^[{_LATIN1_LETTERS}]+$"
_PROBE_TEXT = (
    " It's a  test,\n\tÉté 12. Of\r\nword... ends.\x0b\x0c(x), y! a?b:c;d#e$f%g&h* "
)


class TextEncoder:
    """Encode texts without truncation or special tokens, appending ``eos_token_id`` to each.

    ``path`` is a vocabulary file; the default is in the ``TOKENIZER_DIR`` directory. It is read on
    the driver and shipped to the executors. If the tokenizer encodes words independently, each
    worker caches the token ids of up to a million words and tokenizes only cache misses, which
    produces the same ids several times faster.
    """

    def __init__(self, path: str | None = None, eos_token_id: int = EOS_TOKEN_ID):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = np.array([eos_token_id], TOKEN_ID_DTYPE)
        self._tokenizer = None
        self._by_word = False
        self._spelling: dict[int, str] = {}
        # Sorted word hashes and each word's cache index. The empty word is the end sentinel.
        self._words = self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets. Null is treated as empty."""
        if self._tokenizer is None:
            self._load()
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _load(self) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_latin1_translation(self._tokenizer)
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.fill_null("").to_pylist()
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        token_ids = [
            np.append(np.array(encoding.ids, TOKEN_ID_DTYPE), self._end)
            for encoding in encodings
        ]
        return np.concatenate(token_ids), lengths_to_offsets(
            [len(ids) for ids in token_ids]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = _split_words(texts)
        words = words.dictionary_encode()
        token_lookup = pa.concat_arrays(
            [self._ids_of(words.dictionary), pa.array([self._end.tobytes()])]
        )
        codes = np.insert(
            words.indices.to_numpy(), word_offsets[1:], len(token_lookup) - 1
        )
        data, offsets = flatten_bytes(token_lookup.take(codes))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[word_offsets + np.arange(len(word_offsets))]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as one binary value each, updating the cache."""
        data, offsets = flatten_bytes(words)
        hashes = hash_byte_ranges(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.empty(len(words), np.int32)
        cache_indices[order] = self._places[slots]
        # Compare the words themselves so that a hash collision cannot cause a false cache hit.
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        self._learn(words, np.flatnonzero(is_miss), cache_indices)
        added = np.flatnonzero(is_miss[order])
        self._hashes = np.insert(self._hashes, slots[added], hashes[order[added]])
        self._places = np.insert(
            self._places, slots[added], cache_indices[order[added]]
        )

        token_ids = self._ids.take(cache_indices)
        if len(self._words) > _WORD_CACHE_SIZE:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            self._words = self._words.slice(0, _WORD_CACHE_SIZE // 2)
            self._ids = self._ids.slice(0, _WORD_CACHE_SIZE // 2)
            retained = np.flatnonzero(self._places < len(self._words))
            self._hashes, self._places = self._hashes[retained], self._places[retained]
        return token_ids

    def _learn(
        self, words: pa.Array, misses: np.ndarray, cache_indices: np.ndarray
    ) -> None:
        """Tokenize and cache the words at ``misses``, updating ``cache_indices`` in place."""
        use_fast_path = pc.match_substring_regex(
            words.take(misses).cast(pa.string()), _LATIN1_WORD_PATTERN
        )
        use_fast_path = use_fast_path.to_numpy(zero_copy_only=False) & bool(
            self._spelling
        )
        word_chunks = [self._words]
        id_chunks = [self._ids]
        for indices, tokenize in (
            (misses[use_fast_path], self._ask_model),
            (misses[~use_fast_path], self._ask),
        ):
            cache_indices[indices] = sum(map(len, word_chunks)) + np.arange(
                len(indices)
            )
            word_chunks.append(words.take(indices))
            new_words = (
                word_chunks[-1]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            batch_starts = range(0, len(new_words), _WORD_BATCH_SIZE)
            id_chunks += [
                tokenize(new_words[start : start + _WORD_BATCH_SIZE])
                for start in batch_starts
            ]
        self._words, self._ids = pa.concat_arrays(word_chunks), pa.concat_arrays(
            id_chunks
        )

    def _ask(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(token_counts)
        )

    def _ask_model(self, words: list[str]) -> pa.Array:
        """Tokenize Latin-1 words directly with the model, skipping costly character offset tracking."""
        tokenize = self._tokenizer.model.tokenize
        token_ids, offsets = [], [0]
        for word in words:
            token_ids += [
                token.id for token in tokenize(word.translate(self._spelling))
            ]
            offsets.append(len(token_ids))
        return to_binary_array(np.array(token_ids, TOKEN_ID_DTYPE), np.array(offsets))


def _build_latin1_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin-1 letter to its normalized, pre-tokenized form.

    Return an empty mapping if words cannot be preprocessed one letter at a time.
    """
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer) or any(
        map(str.isalpha, added_tokens)
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    translation = {
        ord(letter): "".join(pre_tokenize(letter)) for letter in _LATIN1_LETTERS
    }
    probe_word = _LATIN1_LETTERS + _LATIN1_LETTERS[::-1]
    return (
        translation
        if pre_tokenize(probe_word) == [probe_word.translate(translation)]
        else {}
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and before common punctuation that follows a letter."""
    data, offsets = flatten_bytes(texts)
    data = data.tobytes()
    classes = np.frombuffer(data.translate(_BYTE_CLASSES.tobytes()), np.uint8)
    non_space = classes != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = (
        non_space[:-1]
        & non_space[1:]
        & ((classes[:-1] != _LETTER) | (classes[1:] != _STOP))
    )
    continues_word[offsets] = False
    starts = np.flatnonzero(non_space > continues_word[:-1])
    lengths = np.flatnonzero(non_space > continues_word[1:]) + 1
    lengths -= starts
    word_bytes = np.frombuffer(
        data.translate(None, string.whitespace.encode()), np.uint8
    )
    return to_binary_array(word_bytes, lengths_to_offsets(lengths)), np.searchsorted(
        starts, offsets
    )
