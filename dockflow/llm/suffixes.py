"""Suffix arrays by induced sorting, a whole bucket of suffixes at a time.

Suffixes are classified as smaller or larger than their successor. The leftmost smaller
ones are sorted, and all others follow from them in two passes over the character
buckets. Order is exact to ``depth`` characters, which is all that is compared later.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last character is unique and smallest."""
    step = np.sign(np.diff(text.astype(np.int32), append=text[-1] + 1))
    at = np.where(step[::-1] != 0, np.arange(len(text)), 0)
    return step[::-1][np.maximum.accumulate(at)][::-1] > 0


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """Order all suffixes, given the leftmost smaller ones in order."""
    counts = np.bincount(text, minlength=letters)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.empty(len(text), np.int32)
    letter = text[seeds]
    seeds = seeds[np.argsort(letter, kind="stable")]
    seed_ends = np.cumsum(np.bincount(letter, minlength=letters))
    head, tail = starts.copy(), ends.copy()

    def before(block: np.ndarray, wanted: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes one further left, by letter, with their rank in the letter."""
        block = block[block > 0] - 1
        block = block[smaller[block] == wanted]
        letter = text[block]
        by_letter = np.argsort(letter, kind="stable")
        block, letter = block[by_letter], letter[by_letter]
        found = np.bincount(letter, minlength=letters)
        rank = np.arange(len(block)) - (np.cumsum(found) - found)[letter]
        return block, letter, rank, found

    def push_up(block: np.ndarray) -> None:
        block, letter, rank, found = before(block, False)
        order[head[letter] + rank] = block
        np.add(head, found, out=head)

    def push_down(block: np.ndarray) -> None:
        block, letter, rank, found = before(block, True)
        order[tail[letter] - 1 - rank] = block
        np.subtract(tail, found, out=tail)

    used = np.flatnonzero(counts)
    for c in used:
        at = starts[c]
        while at < head[c]:
            block, at = order[at : head[c]], int(head[c])
            push_up(block)
        push_up(seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]])
    order[0] = len(text) - 1
    tail[0] = 0
    for c in used[::-1]:
        at = ends[c]
        while at > tail[c]:
            block, at = order[tail[c] : at][::-1], int(tail[c])
            push_down(block)
        push_down(order[starts[c] : head[c]][::-1])
    return order


def _name(text: np.ndarray, seeds: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """Number the substrings from each seed to the next, equal ones alike, in text order."""
    place = np.empty(len(text), np.int32)
    place[seeds] = np.arange(len(seeds))
    length = np.diff(seeds, append=len(text) - 1) + 1
    a, b = in_order[:-1], in_order[1:]
    size = length[place[b]]
    differs = length[place[a]] != size
    active, offset = np.flatnonzero(~differs), 0
    while active.size:
        unlike = text[a[active] + offset] != text[b[active] + offset]
        differs[active[unlike]] = True
        offset += 1
        active = active[~unlike & (size[active] > offset)]
    names = np.empty(len(seeds), np.int64)
    names[place[in_order]] = np.concatenate([[0], np.cumsum(differs)])
    return names


def _rank_by_pairs(names: np.ndarray, depth: int) -> np.ndarray:
    """Rank the suffixes of the string of names, doubling what is compared.

    Only names still tied are sorted again. Each name covers two characters at least.
    """
    names, counts = np.append(names + 1, 0), np.bincount(names)
    ranks = np.concatenate([[0], 1 + np.cumsum(counts) - counts])[names]
    tied, covered = np.flatnonzero(counts[names[:-1] - 1] > 1), 1
    while tied.size and 2 * covered < depth + 2:
        own, following = ranks[tied], ranks[np.minimum(tied + covered, len(ranks) - 1)]
        order = np.argsort(own * len(ranks) + following)
        tied, own, following = tied[order], own[order], following[order]
        new_own = np.concatenate([[True], own[1:] != own[:-1]])
        new = new_own | np.concatenate([[True], following[1:] != following[:-1]])
        first = np.flatnonzero(new)
        at_own = np.flatnonzero(new_own)
        rank = own[first] + first - at_own[np.searchsorted(at_own, first, "right") - 1]
        sizes = np.diff(first, append=len(tied))
        ranks[tied] = np.repeat(rank, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        covered *= 2
    return ranks[:-1]


def suffix_array(text: np.ndarray, letters: int, depth: int) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order.

    ``text`` holds numbers below ``letters`` and ends in a single 0. Suffixes that agree
    in their first ``depth`` characters may come in any order among themselves.
    """
    smaller = _smaller_than_next(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    rough = _induce(text, smaller, seeds, letters)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    names = _rank_by_pairs(_name(text, seeds, rough[is_seed[rough]]), depth)
    return _induce(text, smaller, seeds[np.argsort(names, kind="stable")], letters)


def words_at(data: np.ndarray, offset: int = 0) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray((max(0, len(data) - 7 - offset),), "<u8", data, offset, (1,))


def repeats_previous(data: np.ndarray, order: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """Per position, in text order: do its first ``length`` bytes equal those of the suffix sorted before it?

    This is the permuted common prefix, cut off at ``length``. Only usable positions count.
    """
    previous = np.empty(len(order), np.int32)
    previous[order[1:]], previous[order[0]] = order[:-1], order[0]
    at = np.flatnonzero(usable & usable[previous])
    at = at[previous[at] != at]
    words = words_at(data)
    for offset in [*range(0, length - 7, 8), length - 8]:
        at = at[words[at + offset] == words[previous[at] + offset]]
    result = np.zeros(len(order), bool)
    result[at] = True
    return result
