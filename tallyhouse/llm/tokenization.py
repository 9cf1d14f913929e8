"""Encode documents to token ids and decode them, matching the tokenizers library exactly.

The vocabulary comes from a tokenizers file for a byte-level BPE that uses an end-of-word suffix,
lowercases, and drops whitespace. `bpe` encodes each distinct word once per slice of documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from tallyhouse.config import ConfigError
from tallyhouse.llm.arrays import RaggedArray, get_list_offsets
from tallyhouse.llm.bpe import BytePairEncoder
from tallyhouse.llm.tasks import SLICE_BYTES, Columns, map_slices, map_texts
from tallyhouse.llm.words import dictionary_encode_tokens, split_on_whitespace
from tallyhouse.sources import files

DEFAULT_FILE = "word_bpe_49k.json"

# Code points below the combining marks are already in NFC and stable across Unicode versions.
_NON_LATIN_PATTERN = r"[^\x00-ɏ]"
_SUPPORTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class WordTokenizer:
    """A tokenizer built from the JSON ``definition`` in a tokenizers file."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        pattern = _extract_word_pattern(config)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        tokens = {
            token_id: token for token, token_id in (vocabulary | specials).items()
        }
        self._names = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)]
        )
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.encoder = BytePairEncoder(merges, len(self._names))

        self._inner_symbols = np.array(
            [vocabulary[char] for char in _bytes_to_unicode()]
        )
        self._final_symbols = np.array(
            [vocabulary[char + suffix] for char in _bytes_to_unicode()]
        )
        self._special_names = pa.array(list(specials), pa.string())
        self._special_ids = np.array(list(specials.values()), np.int64)
        special_regex = (
            "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)"
        )
        self._split_specials = re.compile(f"({special_regex})").split
        self._is_unusual = re.compile(f"{_NON_LATIN_PATTERN}|{special_regex}").search
        self._latin_words = regex.compile(pattern).findall
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> WordTokenizer:
        """Read a tokenizers file through Spark, by default `DEFAULT_FILE` in $TOKENIZER_DIR."""
        tokenizer_dir = os.environ.get("TOKENIZER_DIR")
        if not path and not tokenizer_dir:
            raise ConfigError("name a tokenizer file, or set TOKENIZER_DIR")
        return cls(files.read_text(spark, path or f"{tokenizer_dir}/{DEFAULT_FILE}"))

    def __reduce__(self) -> tuple:
        return WordTokenizer, (self._definition,)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as 32-bit token ids. Special tokens are recognized but never added."""
        chunks, chunk_indices = split_on_whitespace(texts)
        word_lists = list(map(self._words, chunks.to_numpy(zero_copy_only=False)))
        words, word_indices = dictionary_encode_tokens(
            pa.array(word_lists, pa.list_(pa.string()))
        )
        ids = self.encoder.encode(self.symbols(words))
        special_idx = pc.index_in(words, self._special_names).fill_null(-1).to_numpy()
        rows = np.flatnonzero(special_idx >= 0)
        special_ids = RaggedArray(
            self._special_ids[special_idx[rows]], np.arange(len(rows) + 1)
        )
        ids = ids.replacing(rows, special_ids)
        return chunk_indices.expand(
            word_indices.expand(ids.holding(ids.values.astype("<i4")))
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode ids to space-separated tokens, as the library does when no decoder is configured.

        Out-of-vocabulary ids are skipped.
        """
        in_range_ids = ids.where((ids.values >= 0) & (ids.values < len(self._names)))
        tokens = self._names.take(in_range_ids.values)
        if tokens.null_count:
            return self.decode(
                in_range_ids.where(tokens.is_valid().to_numpy(zero_copy_only=False))
            )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(in_range_ids.bounds, tokens), " "
        )

    def symbols(self, words: pa.Array) -> RaggedArray:
        """Map each word to byte-level token ids, using the end-of-word variant for its last byte."""
        word_bytes = RaggedArray.from_bytes(words)
        symbols = self._inner_symbols[word_bytes.values]
        last_idx = word_bytes.bounds[1:] - 1
        symbols[last_idx] = self._final_symbols[word_bytes.values[last_idx]]
        return word_bytes.holding(symbols)

    def _words(self, chunk: str) -> list[str]:
        """Pre-tokenize a space-free chunk. Non-Latin scripts need the library's Unicode tables."""
        if not self._is_unusual(chunk):
            lowered = chunk.lower()
            return [lowered] if lowered.isalpha() else self._latin_words(lowered)
        words = []
        for position, part in enumerate(self._split_specials(chunk)):
            if position % 2:
                words.append(part)
            else:
                pieces = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words.extend(word for word, _ in pieces)
        return words


def encode_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    keep: Sequence[Column | str] = ("doc_id",),
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize ``text``, returning ``keep``, ``n_tokens``, two digests and optional ``token_ids``.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers and ``decoded_sha256`` hashes
    the decoded text, so two encodings of a corpus can be compared without transferring either.

    Texts and words are never truncated, and null or empty texts have no tokens. Duplicate rows
    and rows with null ids are preserved, columns not in ``keep`` are dropped, and empty input
    produces empty output.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> Columns:
        ids = tokenizer_bc.value.encode(texts)
        decoded = RaggedArray.from_bytes(tokenizer_bc.value.decode(ids))
        summary = [ids.lengths, _sha256_digests(ids), _sha256_digests(decoded)]
        return [*summary, ids.to_lists()] if with_ids else summary

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids array<int>" if with_ids else ""
    return map_texts(docs, encode, schema, keep, 2 * SLICE_BYTES)


def decode_documents(
    encoded: DataFrame, tokenizer: WordTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids``, returning ``keep`` and ``decoded``. Nulls are treated as no tokens."""
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batch: pa.RecordBatch) -> Columns:
        id_lists = batch["token_ids"]
        ids = RaggedArray(
            id_lists.flatten().fill_null(-1).to_numpy(), get_list_offsets(id_lists)
        )
        return [*batch.columns[:-1], tokenizer_bc.value.decode(ids)]

    schema = StructType(
        [*encoded.select(*keep).schema, StructField("decoded", StringType())]
    )
    return map_slices(encoded.select(*keep, "token_ids"), decode, schema)


def _sha256_digests(rows: RaggedArray) -> pa.Array:
    return pa.array([hashlib.sha256(rows[i]).hexdigest() for i in range(len(rows))])


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(unused_code_points))
        for byte in range(256)
    ]


def _extract_word_pattern(config: dict) -> str:
    """Validate that the tokenizer config is supported and return its word regex."""
    match config:
        case {
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "model": {"type": "BPE", "end_of_word_suffix": str(), "dropout": None},
            "decoder": None,
        } if steps == _SUPPORTED_NORMALIZERS and regex.findall(pattern, " aé \n") == [
            "aé"
        ]:
            return pattern
    raise ConfigError("only a lower-casing byte-level BPE with word ends is supported")
