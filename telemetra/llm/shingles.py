"""Words and five-word shingles of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words of a shingle.
SHINGLE = 5
#: Bits of a shingle's hash; the bits above number the texts of a batch.
HASH_BITS = 44
_MASK = np.uint64((1 << HASH_BITS) - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: nearby inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts (A-Z in lower case, split at ASCII white space) and the number in each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    flat, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    blank = pc.equal(pc.binary_length(texts.fill_null("")), 0).to_numpy(zero_copy_only=False)
    empty = pc.equal(pc.binary_length(flat), 0)
    if pc.any(empty).as_py():
        owner = np.repeat(np.arange(len(sizes)), sizes)
        full = ~empty.to_numpy(zero_copy_only=False)
        flat, sizes = flat.filter(pa.array(full)), np.bincount(owner[full], minlength=len(sizes))
    assert not sizes[blank].any()
    return flat, sizes


def word_hashes(flat: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word: its bytes as the digits of a number in a large odd base."""
    if not len(flat):
        return np.zeros(0, dtype=np.uint64)
    edges = np.frombuffer(flat.buffers()[1], dtype=np.int32)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2], dtype=np.uint8)[edges[0] : edges[-1]]
    starts, sizes = edges[:-1] - edges[0], np.diff(edges)
    powers = np.cumprod(np.full(int(sizes.max()), 0xD6E8FEB86659FD93, dtype=np.uint64))
    digits = (data.astype(np.uint64) + np.uint64(1)) * powers[np.arange(len(data), dtype=np.int32) - np.repeat(starts, sizes)]
    return mixed(np.add.reduceat(digits, starts))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle, by text and hash.

    A text of one to four words has one shingle, made of them all.
    """
    flat, sizes = words(texts)
    hashed = np.append(word_hashes(flat), np.zeros(SHINGLE, dtype=np.uint64))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(owner)) - starts[owner]
    first = place <= np.maximum(sizes[owner] - SHINGLE, 0)
    at = np.flatnonzero(first)
    room = (sizes[owner] - place)[first]
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(SHINGLE):
        value = mixed(value + np.where(room > k, hashed[at + k], np.uint64(0)) + np.uint64(0x9E3779B97F4A7C15))
    keys = np.sort((owner[first].astype(np.uint64) << np.uint64(HASH_BITS)) | (value & _MASK))
    fresh = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, dtype=bool)
    edges = np.append(np.flatnonzero(fresh), len(keys))
    keys = keys[fresh]
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & _MASK, np.diff(edges)
