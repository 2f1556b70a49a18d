"""Encode full texts as token IDs using a tokenizer file from the `tokenizers` library.

Most words in a corpus are repeats, and common tokenizers never merge across the start of a word. Texts are
therefore split at those boundaries, and each worker calls the tokenizer only for fragments missing from its cache.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from operator import attrgetter
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from stridelake.llm.arrays import (
    sizes_to_bounds,
    byte_lengths,
    from_blobs,
    mix_bits,
    to_blobs,
)

ID_TYPE = np.dtype("<u4")
ENCODING_CHUNK_BYTES = 4 * 2**20
MAX_REMEMBERED_FRAGMENTS = 1_000_000
MAX_CACHED_FRAGMENT_LENGTH = 40

_SLOT_BITS = 22
# Small enough that a batch's tokens fit in the CPU cache.
_WORD_BATCH_SIZE = 256
_SPACE, _LINE_FEED = b" \n"
_PUNCTUATION_MARKS = set(punctuation + "\n") - set("'_")
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
_PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Lookup table of whether two consecutive bytes end in a plain (ASCII or Latin-1) letter.
_ENDS_IN_LETTER = np.zeros((256, 256), bool)
_ENDS_IN_LETTER[:, list(ascii_letters.encode())] = True
_ENDS_IN_LETTER[0xC3, [letter.encode()[-1] for letter in _PLAIN_LETTERS]] = True
_PLAIN_WORD_PATTERN = f"^ ?[{_PLAIN_LETTERS}]+$"
_PROBE_TEXT = "Of the words, it's e.g. one.Two  of the 12 345 ,ends.\n\n In  the ÉTÉ (  x... 中文 done, "


def _hash_to_slots(fragments: pa.Array) -> np.ndarray:
    """Hash each fragment's first and last eight bytes to a cache slot."""
    content, bounds = from_blobs(fragments, np.uint8)
    byte_windows = np.ndarray(
        len(content) + 1, "<u8", np.pad(content, (0, 8)), strides=1
    )
    starts = bounds[:-1]
    unused_bits = 8 * np.maximum(8 - np.diff(bounds), 0).astype(np.uint64)
    prefixes = byte_windows[starts] << unused_bits
    suffixes = byte_windows[np.maximum(bounds[1:] - 8, starts)] << unused_bits
    return (mix_bits(mix_bits(prefixes) + suffixes) >> 64 - _SLOT_BITS).view(np.int64)


class _FragmentCache:
    """Array-backed cache from fragments to token IDs, with vectorized lookups for a whole chunk of texts.

    Each slot points to the latest fragment with that hash. Lookups compare full fragments, so collisions only cost time.
    """

    def __init__(self):
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self.fragments = pa.array([""], pa.large_string())
        self.ids = pa.array([b""], pa.binary())

    def find(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, or 0 on a cache miss."""
        indices = self._slots[_hash_to_slots(fragments)]
        return indices * pc.equal(self.fragments.take(indices), fragments).to_numpy(
            zero_copy_only=False
        )

    def add(self, fragments: pa.Array, ids: pa.Array) -> None:
        self._slots[_hash_to_slots(fragments)] = len(self.ids) + np.arange(len(ids))
        self.fragments, self.ids = pa.concat_arrays(
            [self.fragments, fragments]
        ), pa.concat_arrays([self.ids, ids])
        # Otherwise Arrow would retain the replaced arrays' memory in every worker.
        pa.default_memory_pool().release_unused()


def _merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Interleave two arrays, taking from `true_values` where `mask` is set and from `false_values` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


class TextEncoder:
    """Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def _memory(self) -> _FragmentCache:
        return _FragmentCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    @cached_property
    def _plain_spelling(self) -> np.ndarray | None:
        """Translation table that normalizes and pre-tokenizes plain words, or None if that can't be done per character.

        The tokenizer spends two thirds of its time on that step, tracking offsets that aren't needed here.
        The table holds zero-padded UTF-8 for each Latin-1 character.
        """
        char_map = {
            ord(letter): "".join(self._model_inputs(letter))
            for letter in _PLAIN_LETTERS
        }
        char_map[_SPACE] = "".join(self._model_inputs(" a")).removesuffix("a")
        probe_words = [
            f"{space}{_PLAIN_LETTERS}{_PLAIN_LETTERS[::-1]}" for space in ("", " ")
        ]
        maps_per_char = all(
            self._model_inputs(word) == [word.translate(char_map)]
            for word in probe_words
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        table = np.array(
            [chr(code).translate(char_map).encode() for code in range(256)]
        )
        return (
            table
            if maps_per_char
            and not any(token.content.isalpha() for token in added_tokens)
            else None
        )

    @cached_property
    def _opens_word(self) -> bytes:
        """Byte lookup table: 1 if the byte cannot start whitespace or one of the tokenizer's added tokens."""
        added_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return bytes(
            byte not in _WHITESPACE_LEAD_BYTES + added_lead_bytes for byte in range(256)
        )

    @cached_property
    def _closes_word(self) -> bytes:
        """Byte lookup table: 1 for punctuation that is split from a preceding letter and occurs in no added token."""
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        delimiters = {
            ord(mark)
            for mark in _PUNCTUATION_MARKS - set(added_chars)
            if self._parts("aé", f"{mark}b")
        }
        return bytes(byte in delimiters for byte in range(256))

    @cached_property
    def _cuts_lines(self) -> bool:
        """Whether it is safe to split between a single line feed and the following word."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = (self._parts(f"{end}\n", start) for end in "a.1" for start in "b(2")
        return all(probes) and not any("\n" in token.content for token in added_tokens)

    def _parts(self, left: str, right: str) -> bool:
        return self._model_inputs(left + right) == self._model_inputs(
            left
        ) + self._model_inputs(right)

    @cached_property
    def _can_cut(self) -> bool:
        """Whether splitting preserves the token IDs. If not, the tokenizer is given full texts."""
        for token in self._tokenizer.get_added_tokens_decoder().values():
            if token.rstrip or set(token.content) & set(" .,"):
                return False
        reference = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        splits_words = len(set(reference.word_ids)) >= len(_PROBE_TEXT.split())
        return (
            splits_words
            and self._encode([_PROBE_TEXT], cut=True)[0].tolist() == reference.ids
        )

    def encode(
        self, texts: Sequence[str], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` after each text, and the bounds of each text's IDs."""
        ids, bounds = self._encode(texts, self._can_cut)
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _cuts_in(self, raw: bytes) -> np.ndarray:
        """Return a mask over byte offsets, including the end offset, marking where a split preserves the token IDs."""
        content = np.frombuffer(raw, np.uint8)
        is_split = np.zeros(len(raw) + 1, bool)
        starts_word, ends_word = (
            np.frombuffer(raw.translate(table), bool)
            for table in (self._opens_word, self._closes_word)
        )
        is_split[:-2] = (content[:-1] == _SPACE) & starts_word[1:]
        delimiters = np.flatnonzero(ends_word[2:]) + 2
        is_split[
            delimiters[
                _ENDS_IN_LETTER[content[delimiters - 2], content[delimiters - 1]]
            ]
        ] = True
        if self._cuts_lines:
            # Split only after a single line feed: whitespace runs are tokenized differently at the end of a text.
            newlines = np.flatnonzero(content[1:-1] == _LINE_FEED) + 1
            after_ascii = (content[newlines - 1] > _SPACE) & (
                content[newlines - 1] < 0x7F
            )
            is_split[
                newlines[(after_ascii | is_split[newlines]) & starts_word[newlines + 1]]
                + 1
            ] = True
        return is_split

    def _encode(self, texts: Sequence[str], cut: bool) -> tuple[np.ndarray, np.ndarray]:
        raw = [text.encode() for text in texts]
        content = np.frombuffer(joined := b"".join(raw), np.uint8)
        text_bounds = sizes_to_bounds([len(text) for text in raw])
        is_split = self._cuts_in(joined) if cut else np.zeros(len(content) + 1, bool)
        is_split[text_bounds] = True
        split_offsets = np.flatnonzero(is_split)
        fragments = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(content)
        )
        dict_encoded = fragments.dictionary_encode()
        ids, bounds = from_blobs(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices), ID_TYPE
        )
        return ids, bounds[np.searchsorted(split_offsets, text_bounds)]

    def _look_up(self, distinct_fragments: pa.Array) -> pa.Array:
        if len(self._memory.ids) > MAX_REMEMBERED_FRAGMENTS:
            self._memory = _FragmentCache()
        cache_indices = self._memory.find(distinct_fragments)
        is_miss = cache_indices == 0
        misses = distinct_fragments.filter(is_miss)
        ids = self._tokenize(misses)
        is_cacheable = byte_lengths(misses) <= MAX_CACHED_FRAGMENT_LENGTH
        self._memory.add(misses.filter(is_cacheable), ids.filter(is_cacheable))
        return _merge_by_mask(
            is_miss, ids, self._memory.ids.take(cache_indices[~is_miss])
        )

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(fragments, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_word & (self._plain_spelling is not None)
        texts = fragments.to_numpy(zero_copy_only=False)
        fallback_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[~is_plain]
        ]
        fallback_blobs = to_blobs(
            np.fromiter(chain.from_iterable(fallback_ids), ID_TYPE),
            sizes_to_bounds(list(map(len, fallback_ids))),
        )
        return _merge_by_mask(
            is_plain, self._tokenize_plain(texts[is_plain].tolist()), fallback_blobs
        )

    def _tokenize_plain(self, words: list[str]) -> pa.Array:
        ids, sizes = [], []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            char_codes = np.frombuffer(
                "\n".join(words[start : start + _WORD_BATCH_SIZE]).encode("latin-1"),
                np.uint8,
            )
            normalized = (
                self._plain_spelling.take(char_codes)
                .tobytes()
                .translate(None, b"\0")
                .decode()
            )
            tokens = list(map(self._model.tokenize, normalized.split("\n")))
            ids += map(attrgetter("id"), chain.from_iterable(tokens))
            sizes += map(len, tokens)
        return to_blobs(np.array(ids, ID_TYPE), sizes_to_bounds(sizes))


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a `TextEncoder` to the workers. The tokenizer file (a few megabytes) is only needed on the driver."""
    return spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
