"""Split a slice of texts into words, running expensive operations once per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import RaggedArray, get_list_offsets


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace; return the distinct tokens and each text's indices into them."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts.fill_null("")))


def dictionary_encode_tokens(token_lists: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct strings in Arrow lists and the indices of each list's non-empty ones."""
    encoded = pc.dictionary_encode(token_lists.flatten())
    indices = RaggedArray(encoded.indices.to_numpy(), get_list_offsets(token_lists))
    empty_idx = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        indices if empty_idx < 0 else indices.where(indices.values != empty_idx)
    )


def hash_whitespace_tokens(
    texts: pa.Array, fold_case: Callable[[pa.Array], pa.Array]
) -> RaggedArray:
    """Return 64-bit hashes of each text's whitespace-separated words after ``fold_case``."""
    words, word_indices = split_on_whitespace(texts)
    return word_indices.holding(hash_strings(fold_case(words))[word_indices.values])


def hash_alphanumeric_tokens(texts: pa.Array) -> RaggedArray:
    """Return 64-bit hashes of each text's lowercased alphanumeric tokens."""
    chunks, chunk_indices = split_on_whitespace(texts)
    cleaned = pc.replace_substring_regex(chunks, r"[^\pL\pM\pN]+", " ")
    return chunk_indices.expand(hash_whitespace_tokens(cleaned, pc.utf8_lower))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
