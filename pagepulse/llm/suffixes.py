"""Suffix sorting by deep-shallow sorting.

Suffixes are sorted by their first bytes with a multikey quicksort that takes
eight bytes a step and goes on only inside groups that are still equal.  What
is left at the shallow depth shares a long prefix; those groups are ordered by
blind tries, which compare a new suffix with one stored suffix only.
"""

from __future__ import annotations

import numpy as np

STEP = 8
SHALLOW = 32


def words_at(text: np.ndarray) -> np.ndarray:
    """For every position the next eight bytes as one number; positions need eight bytes after them."""
    words = np.empty(max(0, len(text) - STEP + 1), np.uint64)
    for i in range(min(STEP, len(words))):
        words[i::STEP] = np.frombuffer(text, ">u8", (len(text) - i) // STEP, i)
    return words


class BlindTrie:
    """Strings of one length in a trie whose nodes know only the position where they branch."""

    def __init__(self, first: bytes) -> None:
        self.root: list | bytes = first

    def insert(self, new: bytes) -> None:
        node = self.root
        while isinstance(node, list):
            node = node[1].get(new[node[0]]) or next(iter(node[1].values()))
        if node == new:
            return
        split = next(i for i, (a, b) in enumerate(zip(node, new, strict=True)) if a != b)
        above, at = None, self.root
        while isinstance(at, list) and at[0] < split:
            above, at = at, at[1].get(new[at[0]])
        if isinstance(at, list) and at[0] == split:
            at[1][new[split]] = new
        elif at is None:
            above[1][new[above[0]]] = new
        else:
            branch = [split, {node[split]: at, new[split]: new}]
            if above is None:
                self.root = branch
            else:
                above[1][new[above[0]]] = branch

    def ordered(self) -> list[bytes]:
        out, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            if isinstance(node, bytes):
                out.append(node)
            else:
                waiting += [node[1][c] for c in sorted(node[1], reverse=True)]
        return out


def _parts(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the groups that ``new`` marks the starts of."""
    starts = np.flatnonzero(new)
    return starts, np.r_[starts[1:], len(new)]


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``length`` bytes, and where a new string begins in it.

    ``text`` holds at least ``length`` bytes after each start; ``length`` is at
    least eight.
    """
    words = words_at(text)
    order = np.argsort(words[starts], kind="stable")
    keys = words[starts[order]]
    new = np.r_[True, keys[1:] != keys[:-1]] if len(order) else np.zeros(0, bool)
    depths = range(STEP, min(shallow, length - STEP + 1), STEP)
    for depth in depths:
        first, last = _parts(new)
        size = last - first
        group = np.repeat(np.arange(len(first)), size)
        inside = np.flatnonzero((size > 1)[group])
        if not len(inside):
            return order, new
        keys, group = words[starts[order[inside]] + depth], group[inside]
        moved = np.lexsort((keys, group))
        order[inside], keys = order[inside[moved]], keys[moved]
        new[inside[1:]] |= keys[1:] != keys[:-1]
    depth = depths[-1] + STEP if len(depths) else STEP
    rest = [*range(depth, length - STEP + 1, STEP), length - STEP]
    at = starts[order]
    differs = np.zeros(len(order), bool)
    for offset in rest:
        keys = words[at + offset]
        differs[1:] |= keys[1:] != keys[:-1]
    first, last = _parts(new)
    mixed = np.flatnonzero(np.add.reduceat((differs & ~new).astype(np.int32), first)) if len(first) else []
    whole = text.tobytes()
    for a, b in zip(first[mixed].tolist(), last[mixed].tolist(), strict=True):
        held: dict[bytes, list[int]] = {}
        for item, start in zip(order[a:b].tolist(), at[a:b].tolist(), strict=True):
            held.setdefault(whole[start + depth : start + length], []).append(item)
        tails = iter(held)
        trie = BlindTrie(next(tails))
        for tail in tails:
            trie.insert(tail)
        for tail in trie.ordered():
            order[a : a + len(held[tail])] = held[tail]
            new[a] = True
            a += len(held[tail])
    return order, new
