"""Cheapest moves from places with a surplus to places with a shortage."""

from __future__ import annotations

import numpy as np


def cheapest_moves(surplus: np.ndarray, shortage: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much each place gives to each other one, moving all that can move at the least cost.

    Goods go along the shortest path again and again. A path may take back part of an
    earlier move, which is what makes the whole plan cheapest.
    """
    moves = np.zeros(cost.shape, np.int64)
    given, taken = surplus.copy(), shortage.copy()
    while given.any() and taken.any():
        from_distance, to_distance = np.where(given > 0, 0.0, np.inf), np.full(len(taken), np.inf)
        via_giver, via_taker = np.full(len(taken), -1), np.full(len(given), -1)
        # Only a truly shorter way replaces one, so ways never run in circles.
        while (shorter := (ways := from_distance[:, None] + cost).min(axis=0) < to_distance - 1e-9).any():
            via_giver[shorter], to_distance[shorter] = ways.argmin(axis=0)[shorter], ways.min(axis=0)[shorter]
            back = np.where(moves > 0, to_distance - cost, np.inf)
            shorter = back.min(axis=1) < from_distance - 1e-9
            via_taker[shorter], from_distance[shorter] = back.argmin(axis=1)[shorter], back.min(axis=1)[shorter]
        taker = int(np.where(taken > 0, to_distance, np.inf).argmin())
        path, amount = [(int(via_giver[taker]), taker, 1)], taken[taker]
        while via_taker[path[-1][0]] >= 0:
            giver = path[-1][0]
            before = int(via_taker[giver])
            amount = min(amount, moves[giver, before])
            path += [(giver, before, -1), (int(via_giver[before]), before, 1)]
        amount = min(amount, given[path[-1][0]])
        for giver, to, sign in path:
            moves[giver, to] += sign * amount
        given[path[-1][0]] -= amount
        taken[taker] -= amount
    return moves
