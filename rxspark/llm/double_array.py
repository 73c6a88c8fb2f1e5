"""A double-array trie (Aoe, 1989) with vectorized search from every position of a text."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

# Sentinel label that occurs in no key, used to separate texts.
END_OF_KEY = 256

# Grow the arrays when more than this fraction of the pending arcs collide in one placement round.
_MAX_LOAD_FACTOR = 0.95


class DoubleArrayTrie(NamedTuple):
    """State `s` has a transition on byte `b` to `t = base[s] + b` if `check[t] == s`. The root is state 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def build(values: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build a trie from a mapping with non-empty keys. `value` is -1 for non-terminal states."""
    base, check, value = {}, {}, {}
    used = bytearray([1])
    first_free_slot = 1
    last_branch_slot = 1
    queue = deque([(0, 0, sorted(values))])
    while queue:
        state, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            value[state], keys = values[keys[0]], keys[1:]
        children = [
            (label, list(group))
            for label, group in groupby(keys, lambda key: key[depth])
        ]
        if not children:
            continue
        offsets = [label - children[0][0] for label, _ in children]
        used.extend(bytes(max(0, used.rfind(1) + 2 * END_OF_KEY + 2 - len(used))))
        # Single-child nodes fill the gaps. Branching nodes rarely fit there, so search from the last one's slot.
        first_free_slot = used.index(0, max(first_free_slot, END_OF_KEY))
        slot = (
            first_free_slot
            if len(children) == 1
            else used.index(0, max(first_free_slot, last_branch_slot))
        )
        while any(used[slot + offset] for offset in offsets):
            slot = used.index(0, slot + 1)
        if len(children) > 1:
            last_branch_slot = slot
        base[state] = slot - children[0][0]
        for offset, (_, group) in zip(offsets, children):
            used[slot + offset], check[slot + offset] = 1, state
            queue.append((slot + offset, depth + 1, group))
    size = len(used) + END_OF_KEY + 1
    return DoubleArrayTrie(
        _to_dense_array(base, size, 0),
        _to_dense_array(check, size, -1),
        _to_dense_array(value, size, -1),
    )


def build_trie(data: np.ndarray, offsets: np.ndarray) -> DoubleArrayTrie:
    """Bulk-build a trie of millions of distinct non-empty keys, mapping `data[offsets[i]:offsets[i + 1]]` to `i`."""
    parents, labels, terminals = _build_arcs(data, offsets)
    bases, size = _assign_bases(parents, labels)
    slots = np.concatenate([np.zeros(1, np.int32), bases[parents] + labels])
    trie = DoubleArrayTrie(
        np.zeros(size, np.int32),
        np.full(size, -1, np.int32),
        np.full(size, -1, np.int32),
    )
    trie.base[slots], trie.check[slots[1:]], trie.value[slots[terminals]] = (
        bases,
        slots[parents],
        np.arange(len(terminals)),
    )
    return trie


def find_prefix_state(trie: DoubleArrayTrie, prefix: bytes) -> int | None:
    """Return the state reached by `prefix`, or None if no key starts with it."""
    state = 0
    for label in prefix:
        parent = state
        state = int(trie.base[state]) + label
        if trie.check[state] != parent:
            return None
    return state


def matches(
    trie: DoubleArrayTrie, labels: np.ndarray, starts: np.ndarray, root: int = 0
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, the `starts` at which a key of that length matches, and the matched keys' values.

    `labels` holds the bytes of the text and must end with `END_OF_KEY`. With a non-default `root`, the
    search matches the key suffixes that follow that state's prefix.
    """
    states = np.full(len(starts), root, np.int32)
    length = 0
    while len(starts):
        next_states = trie.base.take(states) + labels.take(starts + length)
        active = np.flatnonzero(trie.check.take(next_states) == states)
        starts = starts.take(active)
        states = next_states.take(active)
        length = length + 1
        values = trie.value.take(states)
        matched = np.flatnonzero(values >= 0)
        yield length, starts.take(matched), values.take(matched)


def _to_dense_array(entries: Mapping[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array


def _build_arcs(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number nodes breadth-first. Returns each non-root node's parent and label, and each key's terminal node."""
    lengths = np.diff(offsets)
    nodes = np.zeros(len(offsets) - 1, np.int64)
    parents = [np.zeros(0, np.int32)]
    labels = [np.zeros(0, np.uint8)]
    active, n_nodes = np.arange(len(lengths)), 1
    for depth in range(lengths.max(initial=0)):
        active = active[lengths[active] > depth]
        arcs, arc_indices = np.unique(
            nodes[active] * END_OF_KEY + data[offsets[active] + depth],
            return_inverse=True,
        )
        parents.append((arcs // END_OF_KEY).astype(np.int32))
        labels.append((arcs % END_OF_KEY).astype(np.uint8))
        nodes[active], n_nodes = n_nodes + arc_indices, n_nodes + len(arcs)
    return np.concatenate(parents), np.concatenate(labels), nodes


def _assign_bases(parents: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, int]:
    """Assign each node a base so that no two children share a slot. Returns the bases and the number of slots.

    Nodes are bucketed by fan-out, largest first. All nodes in a bucket try a random base at once and
    retry on collision. Single-child nodes then fill the remaining gaps.
    """
    n_nodes = len(parents) + 1
    rng = np.random.default_rng(0)
    bases = np.zeros(n_nodes, np.int32)
    has_collision = np.zeros(n_nodes, bool)
    slot_owners = np.full(n_nodes + 2 * END_OF_KEY, -1, np.int32)
    fanout_bits = np.frexp(np.bincount(parents).astype(np.float32))[1].astype(np.int8)[
        parents
    ]
    for bits in range(END_OF_KEY.bit_length(), 1, -1):
        pending = np.flatnonzero(fanout_bits == bits)
        while len(pending):
            nodes = parents[pending]
            bases[nodes], has_collision[nodes] = (
                rng.integers(1, len(slot_owners) - END_OF_KEY, len(nodes)),
                False,
            )
            slots = bases[nodes] + labels[pending]
            has_collision[nodes[slot_owners[slots] >= 0]] = True
            nodes, slots = nodes[fits := ~has_collision[nodes]], slots[fits]
            slot_owners[slots] = nodes
            has_collision[nodes[slot_owners[slots] != nodes]] = True
            slot_owners[slots[has_collision[slot_owners[slots]]]] = -1
            n_attempted = len(pending)
            pending = pending[has_collision[parents[pending]]]
            if len(pending) > _MAX_LOAD_FACTOR * n_attempted:
                slot_owners = np.concatenate(
                    [slot_owners, np.full(len(pending), -1, np.int32)]
                )
    single_arcs = np.flatnonzero(fanout_bits == 1)
    bases[parents[single_arcs]] = (
        np.flatnonzero(slot_owners[END_OF_KEY:] < 0)[: len(single_arcs)]
        + END_OF_KEY
        - labels[single_arcs]
    )
    return bases, len(slot_owners) + END_OF_KEY + 1
