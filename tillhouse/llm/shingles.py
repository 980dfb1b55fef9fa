"""Task-local hashing, MinHash sketching and exact comparison of word shingle sets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
MINWISE_TOKENS = 64

# Multiplying by an odd number permutes 64-bit hashes.
_PERMUTATION_MULTIPLIERS = np.array(
    [[xxh3_64_intdigest(b"permutation", seed) | 1] for seed in range(MINWISE_TOKENS)],
    np.uint64,
)
_SHINGLE_HASH_MULTIPLIER = np.uint64(xxh3_64_intdigest(b"shingle") | 1)
_SHINGLE_BATCH_SIZE = 1024

# Shingles that occur in more than 1/N of a group's sets get a column in the dense matrix.
_DENSE_FREQUENCY_DIVISOR = 16
_MATMUL_BATCH_ROWS = 256


def iter_shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_size``
    words produces one shingle. A blank or null text produces none.
    """
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = tokenized.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    empty_hash = np.uint64(xxh3_64_intdigest(b""))
    for start, end in pairwise(tokenized.offsets.to_pylist()):
        word_hashes = hashes[start:end]
        word_hashes = word_hashes[word_hashes != empty_hash]
        width = min(shingle_size, len(word_hashes))
        num_shingles = len(word_hashes) - width + 1
        shingles = word_hashes[:num_shingles].copy()
        for offset in range(1, width):
            shingles *= _SHINGLE_HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
            shingles += word_hashes[offset : offset + num_shingles]
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the low 32 bits of the minimum hash under each permutation.

    The probability that two sets agree on a token is their Jaccard similarity.
    """
    min_hashes = np.full(MINWISE_TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = (
            _PERMUTATION_MULTIPLIERS * shingles[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(np.int32)


def cluster_similar_sets(
    sets: Sequence[np.ndarray], min_percent: int, num_connected: int = 0
) -> np.ndarray:
    """Label each set with the smallest index in its connected component.

    Two sets are linked if their exact Jaccard similarity is at least ``min_percent`` percent. All
    pairs are compared, except among the first ``num_connected`` sets, which are already known to be
    connected. Empty sets never match.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    labels = np.arange(len(sets))
    labels[:num_connected] = 0
    for row, overlap in _iter_overlap_counts(sets, sizes, max(num_connected, 1)):
        is_similar = (overlap > 0) & (
            100 * overlap >= min_percent * (sizes[row] + sizes[:row] - overlap)
        )
        if len(matched_labels := labels[:row][is_similar]):
            labels[row] = matched_labels.min()
            if matched_labels.max() > labels[row]:
                labels[np.isin(labels, matched_labels)] = labels[row]
    return labels


def _iter_overlap_counts(
    sets: Sequence[np.ndarray], sizes: np.ndarray, start: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each set from ``start`` on, yield its index and its intersection sizes with earlier sets.

    Frequent shingles are counted with a matrix product, and rare ones with an inverted index.
    """
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    is_frequent = counts > max(1, len(sets) // _DENSE_FREQUENCY_DIVISOR)
    frequent_mask = is_frequent[codes]
    exact_dtype = np.float32 if sizes.max() < 2**24 else np.float64
    dense = np.zeros((len(sets), np.count_nonzero(is_frequent)), exact_dtype)
    dense[
        set_ids[frequent_mask], (np.cumsum(is_frequent) - 1)[codes[frequent_mask]]
    ] = 1

    rare_mask = ~frequent_mask & (counts > 1)[codes]
    codes = codes[rare_mask]
    set_ids = set_ids[rare_mask]
    code_order = np.argsort(codes)
    postings = set_ids[code_order]
    posting_starts = np.searchsorted(codes[code_order], codes)
    row_starts = np.searchsorted(set_ids, np.arange(len(sets) + 1))
    for low in range(start, len(sets), _MATMUL_BATCH_ROWS):
        high = low + _MATMUL_BATCH_ROWS
        for row, overlap in enumerate(
            (dense[low:high] @ dense[:high].T).astype(np.int64), low
        ):
            row_slice = slice(row_starts[row], row_starts[row + 1])
            if len(lengths := counts[codes[row_slice]]):
                shifts = np.repeat(
                    posting_starts[row_slice] - (np.cumsum(lengths) - lengths), lengths
                )
                matched_ids = postings[shifts + np.arange(len(shifts))]
                overlap[:row] += np.bincount(matched_ids, minlength=row)[:row]
            yield row, overlap[:row]
