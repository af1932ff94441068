"""Task-local helpers for integer records, stored as matrices of shape (fields, records)."""

import numpy as np

from roadpulse.llm.batches import find_run_starts

_BYTE_HASH_TABLE = np.random.default_rng(0).integers(0, 2**64, 256, dtype=np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C13


def pack_records(records: np.ndarray) -> bytes:
    """Serialize records to bytes, omitting each field's all-zero byte planes."""
    records = np.ascontiguousarray(records, dtype=np.int64)
    plane_mask = (
        np.bitwise_or.reduce(records, axis=1).view(np.uint8).reshape(-1, 8) != 0
    )
    plane_mask[0, 0] = True
    return (
        bytes([len(records)])
        + np.packbits(plane_mask).tobytes()
        + _byte_planes(records)[plane_mask].tobytes()
    )


def unpack_records(packed: bytes) -> np.ndarray:
    data = np.frombuffer(packed, np.uint8)
    num_fields = packed[0]
    plane_mask = np.unpackbits(data[1 : num_fields + 1]).reshape(-1, 8).astype(bool)
    planes = data[num_fields + 1 :].reshape(plane_mask.sum(), -1)
    records = np.zeros((num_fields, planes.shape[1]), dtype=np.int64)
    _byte_planes(records)[plane_mask] = planes
    return records


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value, in ascending order."""
    order = np.argsort(values)
    increments = np.zeros(len(values), dtype=np.int64)
    increments[find_run_starts(values[order])[1:]] = 1
    ranks = np.empty_like(increments)
    ranks[order] = np.cumsum(increments)
    return ranks


def sort_keys(records: np.ndarray) -> np.ndarray:
    """Return one integer sort key per record, preserving lexicographic order."""
    keys = np.zeros(records.shape[1], dtype=np.int64)
    for field in records if records.size else ():
        field = field - field.min()
        if not _fits_in_int64(keys, field):
            keys = dense_ranks(keys)
        if not _fits_in_int64(keys, field):
            field = dense_ranks(field)
        keys = keys * (field.max() + 1) + field
    return keys


def search_splitters(
    records: np.ndarray, splitters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right insertion points of each record among the sorted splitters."""
    first_field = np.sort(splitters[0])
    left = np.searchsorted(first_field, records[0])
    right = left.copy()
    tied = np.flatnonzero(np.append(first_field, -1)[left] == records[0])
    keys = sort_keys(np.hstack([splitters, records.take(tied, axis=1)]))
    bounds, keys = np.sort(keys[: len(first_field)]), keys[len(first_field) :]
    left[tied], right[tied] = (
        np.searchsorted(bounds, keys, side) for side in ("left", "right")
    )
    return left, right


def rolling_fingerprints(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit Karp-Rabin fingerprint for every sliding window of ``width`` bytes."""
    powers = np.full(len(data), _HASH_BASE, dtype=np.uint64).cumprod()
    inverse_powers = np.full(
        len(data), pow(_HASH_BASE, -1, 2**64), dtype=np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_HASH_TABLE.take(data) * powers, out=prefix_sums[1:])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return (window_sums * inverse_powers[: len(window_sums)]).view(np.int64)


def _byte_planes(records: np.ndarray) -> np.ndarray:
    """Return a byte view of ``records`` indexed by (field, byte, record)."""
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)


def _fits_in_int64(high: np.ndarray, low: np.ndarray) -> bool:
    return (int(high.max()) + 1) * (int(low.max()) + 1) < 2**63
