"""Sets of hashed word shingles, sorted in one corpus-wide order with the rarest first.

Shingles are counted per *block* of documents, and each count is sent to the *bucket* that covers
the shingle's hash range. Each bucket sums the partial counts and returns totals for recurring
shingles. A message is one binary row, and even the most frequent shingle adds only one entry per
block.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from wagecurve.llm.arrays import dictionary_encode_words, from_binary, to_binary

MESSAGE_SCHEMA = "block int, bucket int, keys binary, counts binary"
SET_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("size", pa.int64()),
        ("fingerprint", pa.binary()),
        ("tokens", pa.binary()),
        ("prefix", pa.list_(pa.int64())),
        ("indexed", pa.int32()),
        ("anchor", pa.int64()),
    ]
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A token packs a frequency level above 56 hash bits, so sorting tokens puts the rarest first.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 2


def count_block_shingles(block: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Return the document frequencies of the block's shingles, as one message per bucket."""
    hashes = np.concatenate(compute_shingle_sets(block["text"], width))
    keys, counts = np.unique(_compute_count_keys(hashes, n_buckets), return_counts=True)
    bucket_ids, starts = np.unique(keys >> 32, return_index=True)
    offsets = np.append(starts, len(keys))
    return _build_messages(
        np.full(len(bucket_ids), block["block"][0].as_py()),
        bucket_ids,
        keys,
        counts,
        offsets,
    )


def bucket_totals(messages: pa.Table) -> pa.Table:
    """Return the messages with corpus-wide counts, dropping shingles that occur only once."""
    keys, offsets = from_binary(messages["keys"], np.uint32)
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, from_binary(messages["counts"], np.uint32)[0])[
        key_indices
    ]
    recurring = np.flatnonzero(totals > 1)
    counts = np.minimum(totals[recurring], np.iinfo(np.uint32).max)
    block_ids, bucket_ids = (messages[name].to_numpy() for name in ("block", "bucket"))
    return _build_messages(
        block_ids,
        bucket_ids,
        keys[recurring],
        counts,
        np.searchsorted(recurring, offsets),
    )


def build_ordered_sets(
    block: pa.Table, totals: pa.Table, width: int, n_buckets: int, threshold: Fraction
) -> pa.Table:
    """Return each document's ``size`` and, if enough shingles recur to match, its ordered set."""
    totals = totals.sort_by("bucket")
    keys, offsets = from_binary(totals["keys"], np.uint32)
    bucket_ids = np.repeat(
        totals["bucket"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    recurring_keys = np.append(bucket_ids << 32 | keys, np.iinfo(np.int64).max)
    counts = from_binary(totals["counts"], np.uint32)[0]
    levels = np.frexp(counts.astype(float) ** _LEVELS_PER_DOUBLING)[1].astype(np.int64)

    rows = []
    for doc_id, hashes in zip(
        block["id"].to_pylist(), compute_shingle_sets(block["text"], width)
    ):
        count_keys = _compute_count_keys(hashes, n_buckets)
        indices = np.searchsorted(recurring_keys, count_keys)
        is_recurring = recurring_keys[indices] == count_keys
        low_bits = (hashes[is_recurring] % 2**_HASH_BITS).astype(np.int64)
        tokens = np.sort(levels[indices[is_recurring]] << _HASH_BITS | low_bits)
        rows.append(
            {
                "id": doc_id,
                "size": len(hashes),
                **_build_prefix_metadata(hashes, tokens, threshold),
            }
        )
    return pa.Table.from_pylist(rows, SET_SCHEMA)


def compute_shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles.

    A non-blank text with fewer than ``width`` words produces one shingle of all its words.
    """
    words, codes, offsets = dictionary_encode_words(texts)
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )[codes]
    # Zero-pad each text so that a short text still fills one window.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    window_hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for step in range(width):
        window_hashes += padded[step : step + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 32

    shingle_sets = []
    for i, length in enumerate(np.diff(offsets)):
        start = offsets[i] + i * width
        hashes = np.sort(
            window_hashes[start : start + max(length - width + 1, min(length, 1))]
        )
        shingle_sets.append(
            np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        )
    return shingle_sets


def _build_prefix_metadata(
    hashes: np.ndarray, tokens: np.ndarray, threshold: Fraction
) -> dict:
    """Build a set's prefix-filtering metadata (Bayardo et al., 2007) and its partitioning anchor.

    A set shares a token with every smaller similar set within its ``prefix``, and with every larger
    similar set within the first ``indexed`` of those tokens. Near-duplicates usually have the same
    ``anchor``, the minimum hash among their more frequent tokens.
    """

    def prefix_length(overlap_ratio: Fraction) -> int:
        min_overlap = -(
            -len(hashes) * overlap_ratio.numerator // overlap_ratio.denominator
        )
        return len(tokens) - min_overlap + 1

    if not len(tokens) or prefix_length(threshold) <= 0:
        return {}
    levels = tokens >> _HASH_BITS
    frequent_tokens = tokens[levels >= levels[len(levels) // 2] - _LEVELS_PER_DOUBLING]
    return {
        "fingerprint": hashlib.blake2b(hashes, digest_size=16).digest(),
        "tokens": tokens.tobytes(),
        "prefix": tokens[: prefix_length(threshold)],
        "indexed": max(prefix_length(2 * threshold / (1 + threshold)), 0),
        "anchor": (frequent_tokens % 2**_HASH_BITS).min(),
    }


def _compute_count_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket id above its low 32 hash bits. Collisions only inflate counts."""
    return (((hashes >> 32) * n_buckets >> 32) << 32 | hashes & 0xFFFFFFFF).astype(
        np.int64
    )


def _build_messages(
    block_ids: np.ndarray,
    bucket_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "block": block_ids.astype(np.int32),
            "bucket": bucket_ids.astype(np.int32),
            "keys": to_binary(keys.astype(np.uint32), offsets),
            "counts": to_binary(counts.astype(np.uint32), offsets),
        }
    )
