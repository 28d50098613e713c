"""Sorted runs of equally long byte strings: front coding, and merging that never compares a known prefix again."""

from __future__ import annotations

import numpy as np


def sort_run(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts `keys` (one per row, bytes as columns), and each key's common prefix with the one before."""
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable")
    ranked = keys[order]
    common = np.zeros(len(keys), np.uint8)
    differs = ranked[1:] != ranked[:-1]
    common[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), keys.shape[1])
    return order, common


def front_code(ranked: np.ndarray, common: np.ndarray) -> bytes:
    """Of each sorted key, only the bytes after its common prefix with the one before."""
    return ranked[np.arange(ranked.shape[1]) >= common[:, None]].tobytes()


def front_decode(tails: bytes, common: np.ndarray, width: int) -> np.ndarray:
    """The keys whose front coding is `tails`."""
    coded = np.frombuffer(tails, np.uint8)
    known = common.astype(np.int64)
    begins = np.cumsum(width - known) - (width - known) - known
    keys = np.empty((len(common), width), np.uint8)
    rows = np.arange(len(common))
    for column in range(width):
        # the last key that spells this column out
        source = np.maximum.accumulate(np.where(known <= column, rows, 0))
        keys[:, column] = coded[begins[source] + column]
    return keys


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs, each given as its keys and common prefixes, with a loser tree.

    Returns the order of the keys (as numbered over all runs in turn) and each
    key's common prefix with the one before it in that order. The tree keeps,
    for each loser, its common prefix with the key that beat it. Against the
    next key from below, the one with the longer prefix comes first without a
    look at the keys; only equal prefixes need a comparison, from there on.
    """
    runs = [(keys, common) for keys, common in runs if len(keys)]
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    width = runs[0][0].shape[1]
    flat = np.concatenate([keys for keys, _ in runs]).tobytes()
    prefix = np.concatenate([common for _, common in runs]).tolist()
    ends = np.cumsum([len(keys) for keys, _ in runs]).tolist()
    heads = [0, *ends[:-1]]
    leaves = 1 << max(0, (len(runs) - 1).bit_length())
    total = ends[-1]
    order, shared = [0] * total, [0] * total

    # a node holds its loser's run and that key's common prefix with the winner; -1: no key left
    loser_run, loser_prefix = [-1] * leaves, [-1] * leaves

    def play(node: int) -> int:
        if node >= leaves:
            return node - leaves if node - leaves < len(runs) else -1
        a, b = play(2 * node), play(2 * node + 1)
        if a < 0 or b < 0:
            return max(a, b)
        p, q, same = heads[a] * width, heads[b] * width, 0
        while same < width and flat[p + same] == flat[q + same]:
            same += 1
        if same < width and flat[p + same] > flat[q + same]:
            a, b = b, a
        loser_run[node], loser_prefix[node] = b, same
        return a

    winner, known = play(1), 0
    for place in range(total):
        at = heads[winner]
        order[place], shared[place] = at, known
        node = (leaves + winner) >> 1
        at += 1
        heads[winner] = at
        if at < ends[winner]:
            known = prefix[at]
        else:
            winner, known = -1, -1
        while node:
            other = loser_prefix[node]
            if other > known:
                rival = loser_run[node]
                loser_run[node], loser_prefix[node] = winner, known
                winner, known = rival, other
            elif other == known and known >= 0:
                rival = loser_run[node]
                p, q, same = heads[winner] * width, heads[rival] * width, known
                while same < width and flat[p + same] == flat[q + same]:
                    same += 1
                if same < width and flat[p + same] > flat[q + same]:
                    loser_run[node], winner = winner, rival
                loser_prefix[node] = same
            node >>= 1
    return np.array(order), np.array(shared)
