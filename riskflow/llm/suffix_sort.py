"""Deep-shallow sorting of byte strings of equal length.

The first characters are sorted by multikey quicksort, with eight bytes as one
character and all open groups of a level sorted together. Strings still tied
at the shallow depth, which in repetitive text stay tied for long, are ordered
by a blind trie instead: it branches on single bytes and compares a new string
with one stored string only.
"""

from __future__ import annotations

import numpy as np

# Depth of the multikey quicksort, in characters of eight bytes.
SHALLOW = 2


def blind_trie_order(strings: list[bytes]) -> list[bytes]:
    """The distinct strings (all of one length) in ascending order."""
    root: bytes | tuple[int, dict] = strings[0]  # a leaf, or (branching position, children by byte there)
    for s in strings[1:]:
        node = root
        while not isinstance(node, bytes):  # blindly, skipped bytes unseen
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        if node == s:
            continue
        differing = int.from_bytes(node) ^ int.from_bytes(s)
        at = len(s) - (differing.bit_length() + 7) // 8
        leaf, parent, node = node, None, root
        while not isinstance(node, bytes) and node[0] < at:
            parent, node = node, node[1][s[node[0]]]
        if not isinstance(node, bytes) and node[0] == at:
            node[1][s[at]] = s
            continue
        branch = (at, {leaf[at]: node, s[at]: s})
        if parent is None:
            root = branch
        else:
            parent[1][s[parent[0]]] = branch
    ordered, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, bytes):
            ordered.append(node)
        else:
            todo += [node[1][b] for b in sorted(node[1], reverse=True)]
    return ordered


def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(new)
    return starts, np.diff(starts, append=len(new))


def sort_strings(group: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``strings`` within each group, and each row's common prefix with the one before.

    The prefix length is -1 where a group begins.
    """
    n, width = strings.shape
    padded = np.zeros((n, -(-width // 8) * 8), dtype=np.uint8)
    padded[:, :width] = strings
    characters = padded.view(">u8").astype(np.uint64)
    order = np.argsort(group, kind="stable")
    new = np.ones(n, dtype=bool)
    new[1:] = np.diff(group[order]) != 0
    group_starts = new.copy()
    for depth in range(min(SHALLOW, characters.shape[1])):
        starts, sizes = _runs(new)
        run = np.repeat(np.arange(len(starts)), sizes)
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        character = characters[order[tied], depth]
        moved = np.lexsort((character, run[tied]))
        order[tied] = order[tied][moved]
        new[tied[1:]] |= np.diff(character[moved]) != 0
    flat = padded.tobytes()
    size = padded.shape[1]
    starts, sizes = _runs(new)
    for start, count in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
        rows: dict[bytes, list[int]] = {}
        for i in order[start:start + count].tolist():
            rows.setdefault(flat[i * size:(i + 1) * size], []).append(i)
        if len(rows) > 1:
            order[start:start + count] = [i for s in blind_trie_order(list(rows)) for i in rows[s]]
    common = np.full(n, -1, dtype=np.int64)
    differs = strings[order[1:]] != strings[order[:-1]]
    common[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    common[group_starts] = -1
    return order, common


def prefix_classes(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
    """A number for each row, equal for rows of one group whose first ``depth`` bytes are equal."""
    classes = np.empty(len(order), dtype=np.int64)
    classes[order] = np.cumsum(common < depth)
    return classes
