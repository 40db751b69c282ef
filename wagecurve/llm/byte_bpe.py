"""Byte-level BPE encoding and decoding, with the tokenizers library over Arrow batches."""

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from wagecurve.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    slices_by_size,
    batch_texts_by_size,
    to_binary,
    to_lists,
)
from wagecurve.llm.expressions import or_empty
from wagecurve.llm.staging import ship_package

# Bytes that map to themselves in a vocabulary; the rest map to characters starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CHARACTER_OF_BYTE = {byte: chr(byte) for byte in PRINTABLE_BYTES} | {
    byte: chr(0x100 + i)
    for i, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}
BYTE_OF_CHARACTER = {character: byte for byte, character in CHARACTER_OF_BYTE.items()}
# The leading UTF-8 byte of every whitespace character.
WHITE_SPACE_LEADS = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_LOOKUP_BYTES = 10 * 2**20
_OUTPUT_BYTES = 2**20
_REMEMBERED_WORDS = 350_000
_WORDS_PER_CALL = 64


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """BPE column functions backed by a vocabulary that is loaded on the driver and broadcast.

    Each row is processed independently and without truncation, so duplicate rows get identical
    results, other columns have no effect, and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _validate_byte_level_tokenizer(json.loads(definition := tokenizer.to_str()))
        ship_package(spark)
        self._definition = spark.sparkContext.broadcast(definition)

    @classmethod
    def from_json(cls, spark: SparkSession, path: str | Path) -> Self:
        """Load a tokenizers JSON file. Its special tokens are recognized in the input text."""
        return cls(spark, Tokenizer.from_file(str(path)))

    @classmethod
    def from_ranks(cls, spark: SparkSession, path: str | Path) -> Self:
        """Load ``<base64 token> <rank>`` lines. Pairs merge at the rank of their concatenation."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            "".join(map(CHARACTER_OF_BYTE.get, base64.b64decode(token))): int(rank)
            for token, rank in filter(None, lines)
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(ranks, key=ranks.get)
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(spark, tokenizer)

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of token ``ids`` and their ``starts``/``ends`` in code points.

        If a character is split across tokens, each of them spans the whole character. Null is
        treated as an empty string.
        """

        @F.arrow_udf("struct<ids: array<int>, starts: array<int>, ends: array<int>>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = self.codec()
            for batch in batches:
                for texts, ids, bounds in codec.encode(batch):
                    columns = (ids, *codec.character_spans(texts, ids, bounds))
                    lists = [
                        to_lists(values.astype(np.int32), bounds) for values in columns
                    ]
                    yield pa.StructArray.from_arrays(lists, ["ids", "starts", "ends"])

        return encode_texts(F.make_valid_utf8(or_empty(text)))

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null arrays, null ids and unknown ids produce no bytes."""

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = self.codec()
            for batch in batches:
                lengths = batch.value_lengths().fill_null(0).to_numpy()
                for rows in slices_by_size(lengths, _OUTPUT_BYTES // 4):
                    yield codec.decode(
                        batch[rows].flatten(), lengths_to_bounds(lengths[rows])
                    )

        return decode_ids(ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, replacing incomplete UTF-8 sequences with U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def codec(self) -> "Codec":
        """Return the current process's cached codec, for use inside a task."""
        return _get_codec(self._definition.value)


class Codec:
    """Batch text encoder and decoder that tokenizes each distinct word only once.

    The pre-tokenizer regex always starts a new match at a space followed by non-whitespace.
    Texts are split there, and the ids of the most frequent words are cached across batches.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        added = self._tokenizer.get_added_tokens_decoder()
        special = {
            token_id: token.content.encode() for token_id, token in added.items()
        }
        bytes_by_id = special | {
            token_id: bytes(map(BYTE_OF_CHARACTER.get, token))
            for token, token_id in vocabulary.items()
            if token_id not in special
        }
        # All unknown ids map to an extra, empty entry at the end.
        self._bytes = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)]
        )
        self._sizes = pc.binary_length(self._bytes).to_numpy()
        self._starts_word = np.ones(256, dtype=bool)
        self._starts_word[
            [*WHITE_SPACE_LEADS, *(token[0] for token in special.values())]
        ] = False
        self._words = self._word_ids = pa.array([], pa.binary())
        self._uses = np.empty(0, np.int64)

    def encode(
        self, batch: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield small chunks of texts with their flattened token ids and per-text bounds."""
        for texts in batch_texts_by_size(batch, _LOOKUP_BYTES):
            words, word_bounds = self._cut_words(texts)
            codes, ids_by_code = self._look_up(words)
            pa.default_memory_pool().release_unused()
            for rows in slices_by_size(
                pc.binary_length(texts).to_numpy(), _OUTPUT_BYTES
            ):
                offsets = word_bounds[rows.start : rows.stop + 1]
                ids, bounds = from_binary(
                    ids_by_code.take(codes[offsets[0] : offsets[-1]]), np.int32
                )
                yield texts[rows], ids, bounds[offsets - offsets[0]]

    def character_spans(
        self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = from_binary(texts, np.uint8)
        char_offsets = lengths_to_bounds((data & 0xC0) != 0x80)
        token_bounds = lengths_to_bounds(self._sizes[ids])
        text_starts = np.repeat(char_offsets[text_bounds[:-1]], np.diff(bounds))
        starts = char_offsets[token_bounds[:-1] + 1] - 1
        return starts - text_starts, char_offsets[token_bounds[1:]] - text_starts

    def decode(self, ids: pa.Array, bounds: np.ndarray) -> pa.Array:
        unknown_id = len(self._bytes) - 1
        ids = ids.fill_null(unknown_id).to_numpy()
        tokens = self._bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, token_bounds = from_binary(tokens, np.uint8)
        return to_binary(data, token_bounds[bounds])

    def _cut_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, bounds = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        # Don't split at a text's last byte: the lookahead byte belongs to the next text.
        is_boundary[bounds[1:] - 1] = False
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return to_binary(data, split_offsets), np.searchsorted(split_offsets, bounds)

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._tokenize(encoded.dictionary[n_cached:])]
        )
        counts = np.bincount(encoded.indices.to_numpy())
        counts[:n_cached] += self._uses - 1
        top_codes = np.sort(np.argsort(-counts)[:_REMEMBERED_WORDS])
        self._words, self._word_ids = encoded.dictionary.take(top_codes), word_ids.take(
            top_codes
        )
        self._uses = counts[top_codes]
        return encoded.indices[n_cached:], word_ids

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words in chunks, joining them only where the pre-tokenizer will split again."""
        data, bounds = from_binary(words, np.uint8)
        first, second = (
            data.take(bounds[:-1] + offset, mode="clip") for offset in (0, 1)
        )
        can_join = (
            (first == ord(" ")) & self._starts_word[second] & (np.diff(bounds) > 1)
        )
        can_join[::_WORDS_PER_CALL] = False
        chunks = to_binary(data, bounds[~np.append(can_join, False)]).cast(pa.string())
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks.to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        return to_binary(
            ids, np.searchsorted(lengths_to_bounds(self._sizes[ids]), bounds)
        )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(definition)


def _validate_byte_level_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if definition["normalizer"] or not required.items() <= pre_tokenizer.items():
        raise ValueError(
            "The tokenizer must be byte-level, without normaliser or prefix space"
        )
    if not BYTE_OF_CHARACTER.keys() <= definition["model"]["vocab"].keys():
        raise ValueError("The vocabulary must hold a token for every byte")
