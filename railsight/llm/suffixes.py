"""Deep-shallow sorting of suffixes, up to a fixed number of bytes."""

from __future__ import annotations

import numpy as np

#: Bytes that decide between suffixes before those still equal go to a blind trie.
SHALLOW_BYTES = 32


class BlindTrie:
    """Strings of one length; a node knows just the position at which its branches differ."""

    def __init__(self, first: bytes, member: int):
        self.root: list = [None, first, [member]]  # a leaf: its string and who has it

    def add(self, string: bytes, member: int) -> None:
        """Follow branches blindly to a leaf, compare with that one string, and branch off where they differ."""
        path, node = [], self.root
        while node[0] is not None:
            path.append(node)
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[1] == string:
            node[2].append(member)
            return
        wrong = int.from_bytes(node[1], "big") ^ int.from_bytes(string, "big")
        differ = len(string) - (wrong.bit_length() + 7) // 8
        other = node[1][differ]
        leaf = [None, string, [member]]
        for node in path:
            if node[0] == differ:
                node[1][string[differ]] = leaf
                return
            if node[0] > differ:
                break
        else:
            node = path[-1][1][string[path[-1][0]]] if path else self.root
        node[:] = [differ, {other: node[:], string[differ]: leaf}]

    def groups(self) -> list[list[int]]:
        """Members in the order of their strings, those with equal strings together."""
        found, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if node[0] is None:
                found.append(node[2])
            else:
                stack += [node[1][b] for b in sorted(node[1], reverse=True)]
        return found


def sort_suffixes(text: bytes, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of suffixes by their first ``depth`` bytes, and which equal the one before them in that order.

    Each suffix has ``depth`` bytes or more. Quicksort takes eight bytes at a
    time and goes on only within groups that are still equal; past
    SHALLOW_BYTES each such group is ordered by a blind trie.
    """
    value = np.frombuffer(text, np.uint8).astype(np.uint64)
    for bits in (8, 16, 32):
        ahead = value[bits // 8:]
        value = (value[:len(ahead)] << np.uint64(bits)) | ahead
    order = np.arange(len(starts))
    same = np.zeros(len(starts), bool)
    same[1:] = True
    shallow = min(depth, SHALLOW_BYTES) // 8 * 8
    for at in range(0, shallow, 8):
        tied = same.copy()
        tied[:-1] |= same[1:]
        place = np.flatnonzero(tied)
        if not len(place):
            break
        group = np.cumsum(~same)[place]
        key = value[starts[order[place]] + at]
        new = np.lexsort((key, group))
        order[place] = order[place][new]
        key = key[new]
        equal = np.zeros(len(place), bool)
        equal[1:] = (key[1:] == key[:-1]) & (group[1:] == group[:-1])
        same[place] = equal
    heads = np.flatnonzero(~same & np.append(same[1:], False))
    ends = np.append(np.flatnonzero(~same), len(same))
    for head, end in zip(heads.tolist(), ends[np.searchsorted(ends, heads, "right")].tolist()):
        members = order[head:end].tolist()
        rest = [text[s + shallow:s + depth] for s in starts[members].tolist()]
        if end - head == 2:
            same[head + 1] = rest[0] == rest[1]
            if rest[1] < rest[0]:
                order[head:end] = members[::-1]
            continue
        trie = BlindTrie(rest[0], members[0])
        for string, member in zip(rest[1:], members[1:]):
            trie.add(string, member)
        at = head
        for equal in trie.groups():
            order[at:at + len(equal)] = equal
            same[at] = False
            at += len(equal)
    return order, same
