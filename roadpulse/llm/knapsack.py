"""Select how many documents of each length are needed to fill a token budget."""

import numpy as np

# Budget reserved for the exact dynamic programming solver: this many tokens, or this multiple of
# the longest document length, whichever is larger.
_EXACT_SOLVE_TOKENS = 1 << 17
_EXACT_SOLVE_DOCUMENTS = 4


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many of the ``counts[i]`` documents of length ``lengths[i]`` to select.

    Lengths must be positive and the budget must not exceed the total token count. The same fraction
    of documents is first selected for every length, which preserves the length distribution. The
    remaining budget does not grow with the corpus and is filled by :func:`solve_bounded_knapsack`.
    """
    order = np.random.default_rng(seed).permutation(len(lengths))
    lengths, counts = lengths[order], counts[order]
    reserved = max(
        _EXACT_SOLVE_TOKENS, _EXACT_SOLVE_DOCUMENTS * int(lengths.max(initial=0))
    )
    selected = _allocate_proportionally(lengths, counts, max(budget - reserved, 0))
    selected += solve_bounded_knapsack(
        lengths, counts - selected, budget - int(selected @ lengths)
    )
    return selected[np.argsort(order)]


def solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``; ties go to the lower total."""
    limit = budget + min(budget, int(lengths.max(initial=0)))
    bundles = _binary_split_counts(lengths, counts, limit)
    reachable = np.zeros(limit + 1, dtype=bool)
    reachable[0] = True
    last_bundle = np.zeros(limit + 1, dtype=np.int32)
    for bundle_index, (item, copies) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = copies * int(lengths[item])
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums] = True
        last_bundle[new_sums] = bundle_index

    sums = np.flatnonzero(reachable)
    total = int(sums[np.argmin(np.abs(sums - budget))])
    selected = np.zeros(len(lengths), dtype=np.int64)
    while total:
        item, copies = bundles[last_bundle[total]]
        selected[item] += copies
        total -= copies * int(lengths[item])
    return selected


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, limit: int
) -> list[tuple[int, int]]:
    """Split each length's usable count into bundles of 1, 2, 4, ... that can form any count."""
    bundles = []
    for item, remaining in enumerate(np.minimum(counts, limit // lengths).tolist()):
        copies = 1
        while remaining > 0:
            bundles.append((item, min(copies, remaining)))
            remaining -= copies
            copies *= 2
    return sorted(bundles, key=lambda bundle: bundle[1])


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate ``budget`` proportionally to within one document, carrying over rounding error."""
    total = int(counts @ lengths)
    selected = np.zeros(len(lengths), dtype=np.int64)
    cumulative_tokens = allocated_tokens = 0
    for item, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        cumulative_tokens += length * count
        selected[item] = copies = min(
            (cumulative_tokens * budget // total - allocated_tokens) // length, count
        )
        allocated_tokens += copies * length
    return selected
