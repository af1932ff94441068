"""Task-local steps of suffix sorting with the difference cover {1, 2} modulo 3.

This is DC3 (Kärkkäinen, Sanders and Burkhardt, 2006):

1. Sort the symbol triples at the sample positions (those not divisible by 3) and assign each a
   lexicographic name.
2. Recurse on the reduced string of names to rank the sample suffixes.
3. Merge in the non-sample suffixes. Any two suffixes both reach a sample position after the same
   shift of at most two, so each comparison needs at most two symbols and one rank.

Suffixes are only sorted to a given depth, so the recursion stops after log3(depth) levels.
"""

import numpy as np

from roadpulse.llm.batches import offsets
from roadpulse.llm.records import (
    dense_ranks,
    rolling_fingerprints,
    search_splitters,
    sort_keys,
)

# Field indices of a suffix record. RANK_1 and RANK_2 are the ranks of the first positions at or
# after the suffix start that are 1 and 2 modulo 3. Only full-window records have a PREFIX.
OFFSET, FIRST, SECOND, RANK_1, RANK_2, PREFIX = range(6)
# Fields used to compare two suffixes, keyed by (own offset mod 3, other offset mod 3).
_COMPARISON_FIELDS = {
    (0, 1): [FIRST, RANK_1],
    (0, 2): [FIRST, SECOND, RANK_2],
    (1, 0): [FIRST, RANK_2],
    (1, 1): [RANK_1],
    (1, 2): [RANK_1],
    (2, 0): [FIRST, SECOND, RANK_1],
    (2, 1): [RANK_2],
}


def all_triples(symbols: np.ndarray) -> np.ndarray:
    """Return a record for every position: its offset and the three symbols starting there."""
    return _build_triple_records(
        symbols, np.arange(len(symbols)), np.arange(len(symbols))
    )


def sample_triples(symbols: np.ndarray) -> np.ndarray:
    """Return a record per sample position: its reduced-string offset and its three symbols."""
    return _build_triple_records(symbols, *_sample_positions(len(symbols)))


def triple_places(triples: np.ndarray) -> np.ndarray:
    """Return the dense rank of each triple; equal triples share a rank."""
    return dense_ranks(sort_keys(triples[1:]))


def scatter_values(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return an array with ``values`` at ``indices`` and zeros elsewhere."""
    result = np.zeros(indices.max(initial=0) + 1, dtype=np.int64)
    result[indices] = values
    return result


def encode_byte_triples(data: np.ndarray) -> np.ndarray:
    """Build the reduced string for bytes, packing each triple into an integer to avoid a sort."""
    reduced_offsets, first, second, third = sample_triples(data)
    return scatter_values(reduced_offsets, (first << 16 | second << 8 | third) + 1)


def build_suffix_records(
    symbols: np.ndarray, sample_ranks: np.ndarray, starts: np.ndarray | None = None
) -> np.ndarray:
    """Build records for the suffixes at ``starts`` (default: all) from the reduced-string ranks."""
    starts = np.arange(len(symbols)) if starts is None else starts
    positions, reduced_offsets = _sample_positions(len(symbols))
    ranks = np.zeros(len(symbols) + 2, dtype=np.int64)
    ranks[positions] = sample_ranks[reduced_offsets]
    next_symbols = np.pad(symbols[1:], (0, 1))[starts]
    next_mod1 = (starts + 1) // 3 * 3 + 1
    next_mod2 = starts // 3 * 3 + 2
    return np.vstack(
        [starts, symbols[starts], next_symbols, ranks[next_mod1], ranks[next_mod2]]
    )


def joined(passages: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(passages), np.uint8)


def build_window_records(
    passages: list[bytes], sample_ranks: np.ndarray, width: int
) -> np.ndarray:
    """Build a fingerprinted suffix record for each ``width``-byte window within a passage."""
    data = joined(passages)
    lengths = [len(passage) for passage in passages]
    remaining_bytes = np.repeat(offsets(lengths)[1:], lengths) - np.arange(len(data))
    starts = np.flatnonzero(remaining_bytes >= width)
    fingerprints = rolling_fingerprints(data, width)[starts]
    return np.vstack([build_suffix_records(data, sample_ranks, starts), fingerprints])


def group_by_remainder(suffixes: np.ndarray) -> list[np.ndarray]:
    remainders = suffixes[OFFSET] - suffixes[OFFSET] // 3 * 3
    return [np.flatnonzero(remainders == remainder) for remainder in range(3)]


def merged_places(suffixes: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each suffix by merging the remainder groups pairwise."""
    groups = group_by_remainder(suffixes)
    ranks = np.zeros(suffixes.shape[1], dtype=np.int64)
    for left, right in ((0, 1), (1, 2), (2, 0)):
        left_keys = _select_fields(
            suffixes, _COMPARISON_FIELDS[left, right], groups[left]
        )
        right_keys = _select_fields(
            suffixes, _COMPARISON_FIELDS[right, left], groups[right]
        )
        order = np.argsort(sort_keys(np.hstack([left_keys, right_keys])))
        n_preceding = np.arange(len(order))
        # Each suffix is in two merges, so count predecessors from its own group in only one.
        n_preceding[np.flatnonzero(order < len(groups[left]))] -= np.arange(
            len(groups[left])
        )
        np.add.at(
            ranks, np.concatenate([groups[left], groups[right]])[order], n_preceding
        )
    return ranks


def locate_suffixes(suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Run :func:`search_splitters` on splitters of remainder 1, comparable with any suffix."""
    locations = np.empty((2, suffixes.shape[1]), dtype=np.int64)
    for remainder, indices in enumerate(group_by_remainder(suffixes)):
        keys = _select_fields(suffixes, _COMPARISON_FIELDS[remainder, 1], indices)
        locations[0, indices], locations[1, indices] = search_splitters(
            keys, splitters[_COMPARISON_FIELDS[1, remainder]]
        )
    return locations


def compare_adjacent_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix order of :func:`build_window_records` and a mask of adjacent duplicates."""
    order = np.argsort(merged_places(windows))
    equals_next = np.flatnonzero(np.diff(windows[PREFIX][order]) == 0)
    is_duplicate = np.zeros(len(order), dtype=bool)
    is_duplicate[order[equals_next]] = is_duplicate[order[equals_next + 1]] = True
    return order, is_duplicate


def rank_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Rank suffixes to ``depth`` by running all DC3 steps on a string that fits in one task."""
    if depth <= 3:
        return triple_places(all_triples(symbols)) + 1
    triples = sample_triples(symbols)
    reduced = scatter_values(triples[OFFSET], triple_places(triples) + 1)
    return (
        merged_places(
            build_suffix_records(symbols, rank_suffixes(reduced, reduced_depth(depth)))
        )
        + 1
    )


def reduced_depth(depth: int) -> int:
    """Return the depth in the reduced string that covers ``depth`` original symbols."""
    return -(-depth // 3)


def _sample_positions(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample positions and their offsets in the reduced string.

    The reduced string holds the positions of remainder 1, a zero separator, then those of
    remainder 2. Position 1 is sampled even if it is past the end, so the string is never empty.
    """
    mod1 = np.arange(1, max(length, 2), 3)
    mod2 = np.arange(2, length, 3)
    return np.concatenate([mod1, mod2]), np.concatenate(
        [mod1 // 3, mod2 // 3 + len(mod1) + 1]
    )


def _build_triple_records(
    symbols: np.ndarray, positions: np.ndarray, target_offsets: np.ndarray
) -> np.ndarray:
    padded = np.pad(symbols, (0, 3))
    return np.vstack(
        [target_offsets, *(padded[shift:][positions] for shift in range(3))]
    )


def _select_fields(
    records: np.ndarray, fields: list[int], indices: np.ndarray
) -> np.ndarray:
    return np.vstack([records[field][indices] for field in fields])
