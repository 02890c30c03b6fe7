"""K-d trees over the letter counts of words, to find words that are one edit apart.

One edit changes letter counts by two in all at most: a replaced letter adds one and takes one, an
inserted letter adds one.  Counts are kept in unary in two 64-bit numbers, so how many letters a word
lacks or has beyond a box is a bit count.  Letters beyond a-z share sixteen counters, and counts stop
at three; both can only bring words nearer together, so no pair is missed.
"""

from __future__ import annotations

import numpy as np

LETTERS, OTHERS, MOST = 26, 16, 3
_HALF = (LETTERS + OTHERS) // 2
_SHIFT = np.arange(_HALF, dtype=np.uint64) * np.uint64(MOST)

#: Letters that a near word may have more and less: of the same length, and one letter longer.
SAME, LONGER = (1, 1), (1, 0)


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Counts of each letter for each row of ``codes``, up to ``MOST``."""
    counter = np.where((codes >= 97) & (codes < 97 + LETTERS), codes - 97, LETTERS + codes % OTHERS)
    counts, rows = np.zeros((len(codes), LETTERS + OTHERS), np.uint8), np.arange(len(codes))
    for column in counter.T:
        counts[rows, column] = np.minimum(counts[rows, column] + 1, MOST)
    return counts


def unary(counts: np.ndarray) -> np.ndarray:
    """Rows of counts as two numbers each, with as many bits set as letters are counted."""
    bits = (np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)
    return np.stack([np.bitwise_or.reduce(bits[:, i : i + _HALF] << _SHIFT, 1) for i in (0, _HALF)], 1)


def _beyond(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Letters that each row of ``a`` has beyond ``b``."""
    return np.bitwise_count(a & ~b).sum(1, dtype=np.int64)


class LetterTree:
    """A k-d tree over letter counts; leaves are numbered from 0.

    With ``regions`` the leaves divide all words there can be, also those that the tree was not built
    from.  Else each box fits its words closely, and ``order`` lists them leaf by leaf from ``start``.
    """

    def __init__(self, counts: np.ndarray, leaf_size: int, regions: bool = False):
        everything = (np.zeros(counts.shape[1], np.uint8), np.full(counts.shape[1], MOST, np.uint8))
        boxes, children, order, start = [], [], [], [0]
        todo = [(np.arange(len(counts)), everything, None)]
        while todo:
            rows, box, place = todo.pop()
            own = counts[rows]
            if not regions and len(rows):
                box = (own.min(0), own.max(0))
            if place is not None:
                children[place[0]][place[1]] = len(boxes)
            axis = int(own.var(0).argmax()) if len(rows) > leaf_size else 0
            if len(rows) > leaf_size and own[:, axis].min() < own[:, axis].max():
                cut = min(int(np.median(own[:, axis])), int(own[:, axis].max()) - 1)
                below, (low, high) = own[:, axis] <= cut, box
                left, right = high.copy(), low.copy()
                left[axis], right[axis] = cut, cut + 1
                todo += [(rows[below], (low, left), (len(boxes), 0)), (rows[~below], (right, high), (len(boxes), 1))]
                children.append([0, 0])
            else:
                children.append([-1, len(start) - 1])
                order.append(rows)
                start.append(start[-1] + len(rows))
            boxes.append(box)
        self.low, self.high = (unary(np.array([b[i] for b in boxes])) for i in (0, 1))
        self.children, self.order, self.start = np.array(children), np.concatenate(order), np.array(start)

    def leaves(self, words: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``words``, leaf) where the leaf's box holds counts with up to ``more`` letters more and ``less`` less."""
        word, node, found = np.arange(len(words)), np.zeros(len(words), np.int64), []
        while len(word):
            near = (_beyond(self.low[node], words[word]) <= more) & (_beyond(words[word], self.high[node]) <= less)
            word, (left, right) = word[near], self.children[node[near]].T
            done = left < 0
            found.append((word[done], right[done]))
            word, node = np.tile(word[~done], 2), np.concatenate([left[~done], right[~done]])
        return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by exactly one replaced or, where ``long`` has one more, inserted letter."""
    size = short.shape[1]
    if size == long.shape[1]:
        return (short != long).sum(1) == 1
    before = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return before + behind >= size


def near_pairs(words: np.ndarray, points: np.ndarray, limit: int = 1 << 12, leaf_size: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``words``, row of ``points``) that are one edit apart; both hold letters, points are as long or one letter longer."""
    more, less = SAME if words.shape[1] == points.shape[1] else LONGER
    counts, found = letter_counts(points), [(np.zeros(0, np.int64),) * 2]
    tree, packed = LetterTree(counts, leaf_size), unary(counts)
    for first in range(0, len(words), limit):
        some = words[first : first + limit]
        own = unary(letter_counts(some))
        word, leaf = tree.leaves(own, more, less)
        size = np.diff(tree.start)[leaf]
        ends = np.cumsum(size)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(tree.start[leaf] - (ends - size), size)
        word, point = np.repeat(word, size), tree.order[place]
        near = (_beyond(packed[point], own[word]) <= more) & (_beyond(own[word], packed[point]) <= less)
        word, point = word[near], point[near]
        near = _one_edit(some[word], points[point])
        found.append((word[near] + first, point[near]))
    return tuple(np.concatenate([f[i] for f in found]) for i in (0, 1))
