"""Front coding for sorted runs of fixed-width keys, and a k-way merge using an LCP-aware loser tree.

A front-coded key stores the length of its longest common prefix (LCP) with the previous key, plus the remaining
suffix. The tree (Bingmann, Eberle and Sanders, 2017) stores every key in the same form, relative to the key it last
lost to. Of two keys, the one with the longer LCP with the last winner is smaller, so no bytes need to be compared.
Suffixes are compared only on a tie, after which the prefix shared with the winner is stripped from the loser. Known
prefixes are therefore discarded rather than just skipped, and are never compared again.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.words import sizes_to_offsets


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    return np.argsort(
        np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable"
    )


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's common prefix with the previous row."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), np.bool_)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_encode(keys: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Strip each key's common prefix and return the concatenated suffixes."""
    return keys[_suffix_mask(lcps, keys.shape[1])]


def decode(
    lcps: np.ndarray,
    suffixes: np.ndarray,
    width: int,
    rows: np.ndarray,
    first_column: int = 0,
) -> np.ndarray:
    """Decode the selected ``rows`` of front-coded keys, starting at ``first_column``."""
    offsets = sizes_to_offsets(width - lcps)[:-1] - lcps
    row_indices = np.arange(len(lcps))
    keys = np.empty((len(rows), width - first_column), np.uint8)
    for column in range(first_column, width):
        source_rows = np.maximum.accumulate(np.where(lcps <= column, row_indices, 0))[
            rows
        ]
        keys[:, column - first_column] = suffixes[offsets[source_rows] + column]
    return keys


def merge_runs(
    lcps: np.ndarray, suffixes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted runs delimited by ``bounds``. The first key of each run must have an LCP of 0.

    Returns the key indices in sorted order, and each key's LCP length with its predecessor in that order.
    """
    num_runs = len(bounds) - 1
    data = suffixes.tobytes()
    offsets = sizes_to_offsets(width - lcps).tolist()
    heads = bounds[:-1].tolist()
    ends = bounds[1:].tolist()
    low_byte_masks = [256**num_bytes - 1 for num_bytes in range(width + 1)]
    # Each node stores a loser's run, suffix length and suffix as an integer. The sentinel length -1 beats every key,
    # so it is displaced as the tree is built; a length greater than the width marks an exhausted run.
    node_run = [0] * num_runs
    node_length = [-1] * num_runs
    node_suffix = [0] * num_runs

    def replay_path(run: int) -> tuple[int, int]:
        """Replay the comparisons from a run's leaf to the root, and return the winner's run and suffix length."""
        length, suffix, head = width + 1, 0, heads[run]
        if head < ends[run]:
            suffix_bytes = data[offsets[head] : offsets[head + 1]]
            length = len(suffix_bytes)
            suffix = int.from_bytes(suffix_bytes)
        node = (run + num_runs) >> 1
        while node:
            stored_length = node_length[node]
            if stored_length < length:
                run, node_run[node] = node_run[node], run
                suffix, node_suffix[node] = node_suffix[node], suffix
                length, node_length[node] = stored_length, length
            elif stored_length == length and 0 < length <= width:
                loser_suffix = node_suffix[node]
                if loser_suffix < suffix:
                    run, node_run[node] = node_run[node], run
                    suffix, loser_suffix = loser_suffix, suffix
                node_length[node] = loser_length = (
                    (loser_suffix ^ suffix).bit_length() + 7
                ) >> 3
                node_suffix[node] = loser_suffix & low_byte_masks[loser_length]
            node >>= 1
        return run, length

    order, suffix_lengths = [], []
    for run_idx in range(num_runs):
        winner, length = replay_path(run_idx)
    for _ in range(len(lcps)):
        order.append(heads[winner])
        suffix_lengths.append(length)
        heads[winner] += 1
        winner, length = replay_path(winner)
    return np.array(order, np.int64), width - np.array(suffix_lengths, np.int64)


def _suffix_mask(lcps: np.ndarray, width: int) -> np.ndarray:
    return (np.arange(width) >= np.arange(width + 1)[:, None])[lcps]
