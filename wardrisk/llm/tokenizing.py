"""Batch text encoding with a ``tokenizers`` vocabulary, using a cache to avoid re-encoding frequent words."""

import json
import re
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from wardrisk.llm import ragged
from wardrisk.llm.texts import Spans, TextBatch

# Each worker caches up to 2**21 words of at most 23 bytes and 11 token IDs, which takes 100 MB with 16-bit IDs.
CACHE_SLOT_BITS = 21
CACHE_KEY_UINT64S = 3
MAX_CACHED_IDS = 11

SPLIT_POINT_PATTERN = re.compile(r"\s|[A-Za-z][!-/]")


class TextEncoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    A byte-level tokenizer never merges a word with the whitespace or punctuation that follows it. Texts are therefore
    split into pre-tokens at those boundaries, and only cache misses are sent to the tokenizer. Cache lookups compare
    the pre-token's bytes, not just a hash. Any other tokenizer type bypasses the cache and encodes whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(definition))
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._keys = np.zeros((1 << CACHE_SLOT_BITS, CACHE_KEY_UINT64S), np.uint64)
        self._counted_ids = np.zeros(
            (1 << CACHE_SLOT_BITS, 1 + MAX_CACHED_IDS), id_dtype
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids, counts = self._tokenize(
                texts.cut_out(texts.bounds[:-1], texts.bounds[1:])
            )
            return ids, ragged.lengths_to_bounds(counts)
        pretokens = _pretokenize(texts)
        keys, slots, fits_in_key = _build_cache_keys(texts, pretokens)
        cached = self._counted_ids.take(slots, axis=0)
        key_diffs = reduce(np.bitwise_or, (self._keys.take(slots, axis=0) ^ keys).T)
        misses = np.flatnonzero((key_diffs != 0) | ~fits_in_key)

        word_to_idx: dict[bytes, int] = {}
        missed_words = texts.cut_out(pretokens.starts[misses], pretokens.ends[misses])
        word_idx = np.array(
            [word_to_idx.setdefault(word, len(word_to_idx)) for word in missed_words],
            np.int64,
        )
        new_ids, new_counts = self._tokenize(list(word_to_idx))

        id_buffer = np.concatenate([cached.ravel(), new_ids.astype(cached.dtype)])
        counts = cached[:, 0].astype(np.int64)
        starts = np.arange(1, cached.size, 1 + MAX_CACHED_IDS)
        counts[misses], starts[misses] = (
            new_counts[word_idx],
            cached.size + ragged.lengths_to_bounds(new_counts)[word_idx],
        )

        cacheable = misses[fits_in_key[misses] & (counts[misses] <= MAX_CACHED_IDS)]
        to_cache = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._keys[slots[to_cache]] = keys[to_cache]
        padded_ids = id_buffer.take(
            starts[to_cache, None] + np.arange(MAX_CACHED_IDS), mode="clip"
        )
        self._counted_ids[slots[to_cache]] = np.column_stack(
            [counts[to_cache], padded_ids]
        )
        return (
            id_buffer.take(ragged.concat_ranges(starts, counts)).astype(np.uint32),
            ragged.lengths_to_bounds(counts)[pretokens.bounds],
        )

    def _tokenize(self, raw_texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            [raw.decode() for raw in raw_texts], add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    return TextEncoder(definition)


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and definition.get("normalizer") is None
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or SPLIT_POINT_PATTERN.search(token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _pretokenize(texts: TextBatch) -> Spans:
    """Split before ASCII whitespace not preceded by other whitespace, and between a letter and ``[!-/]``."""
    data, is_space = texts.data, texts.is_space()
    is_boundary = is_space.copy()
    is_boundary[1:] &= ~is_space[:-1]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1, E2 or E3.
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= data[:-3] - 0xE1 >= 3
    is_boundary[1:] |= ((data[:-1] | 32) - ord("a") < 26) & (
        data[1:] - ord("!") <= ord("/") - ord("!")
    )
    return texts.cut_before(is_boundary)


def _build_cache_keys(
    texts: TextBatch, pretokens: Spans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's key (its bytes, with the length in the last byte), slot, and whether it fits in a key."""
    lengths = pretokens.ends - pretokens.starts
    keys = np.zeros((len(lengths), CACHE_KEY_UINT64S), np.uint64)
    keys[:, 0] = texts.octets(pretokens.starts, pretokens.ends)
    hashes = keys[:, 0].copy()
    for chunk in range(1, CACHE_KEY_UINT64S):
        longer = np.flatnonzero(lengths > 8 * chunk)
        keys[longer, chunk] = texts.octets(
            pretokens.starts[longer] + 8 * chunk, pretokens.ends[longer]
        )
        hashes[longer] = hashes[longer] * ragged.GOLDEN_GAMMA + keys[longer, chunk]
    keys[:, -1] |= lengths.view(np.uint64) << 56
    return (
        keys,
        (ragged.mix64(hashes) >> 64 - CACHE_SLOT_BITS).view(np.int64),
        lengths < 8 * CACHE_KEY_UINT64S,
    )
