"""Find key pairs within a Hamming distance using a dual-tree traversal of a binary trie.

Sorted keys form an implicit trie: a node is a range of keys with a common prefix, and its children
are the subranges whose next bit is 0 and 1. Each traversal step is vectorized over many node pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

KEY_BITS = 64

_PAIRS_AT_ONCE = 2**16


def find_close_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of key pairs under the node ``pairs`` within Hamming distance ``budget``.

    Each column of ``pairs`` holds the start and stop of a node at ``depth``, those of a second node
    (possibly the same), and the distance between their prefixes. A node's ``keys`` must be unique,
    unsigned and ascending. Traversal is depth-first to bound memory regardless of the pair count.
    """
    prefix_ones_by_depth = {}
    stack = [(depth, pairs.astype(np.int32))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue

        # Single-key nodes are leaves, so compare their remaining bits directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        if is_match.any():
            yield a[is_match], b[is_match]

        if not is_leaf_pair.all():
            if depth not in prefix_ones_by_depth:
                bits = (keys >> (KEY_BITS - 1 - depth)) & 1
                prefix_ones_by_depth[depth] = np.pad(
                    np.cumsum(bits, dtype=np.int32), (1, 0)
                )
            parents = pairs.compress(~is_leaf_pair, axis=1)
            stack.append(
                (
                    depth + 1,
                    _expand_child_pairs(parents, prefix_ones_by_depth[depth], budget),
                )
            )


def _expand_child_pairs(
    pairs: np.ndarray, prefix_ones: np.ndarray, budget: int
) -> np.ndarray:
    """Return child pairs, adding 1 to the distance on a bit mismatch and pruning above ``budget``."""
    a_start, a_stop, b_start, b_stop, distances = pairs
    a_split = a_stop - (prefix_ones[a_stop] - prefix_ones[a_start])
    b_split = b_stop - (prefix_ones[b_stop] - prefix_ones[b_start])
    # A node paired with itself would emit its two children in both orders, so prune one.
    mirrored_distances = np.where(a_start == b_start, budget + 1, distances + 1)
    children = np.hstack(
        [
            [a_start, a_split, b_start, b_split, distances],
            [a_split, a_stop, b_split, b_stop, distances],
            [a_start, a_split, b_split, b_stop, distances + 1],
            [a_split, a_stop, b_start, b_split, mirrored_distances],
        ]
    )
    is_nonempty = (children[0] < children[1]) & (children[2] < children[3])
    return children.compress(is_nonempty & (children[4] <= budget), axis=1)
