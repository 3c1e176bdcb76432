"""ProbMinHash signatures of weighted sets (Ertl, IEEE TKDE 34, 2022), many sets at a time."""

from __future__ import annotations

import numpy as np

from provisio.llm.shingles import mixed

_STEP = np.uint64(0x9E3779B97F4A7C15)


def probminhash(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, sets: int, registers: int) -> np.ndarray:
    """Signatures of ``sets`` sets, one row of ``registers`` element hashes each.

    Element ``i`` belongs to set ``owners[i]`` and occurs there once, with ``weights[i]``. It
    arrives at the rate of its weight, each time in a random register; a register keeps the
    element that arrived first. An element stops when its next arrival is later than all that its
    set's registers hold. Two sets agree in a register with the probability of their probability
    Jaccard similarity. Registers of an empty set hold 0.
    """
    first = np.full(sets * registers, np.inf)
    signature = np.zeros(sets * registers, dtype=np.uint64)
    active = np.arange(len(elements))
    times = np.zeros(len(elements))
    done, width = 0, 1
    while len(active):
        serial = np.arange(done + 1, done + width + 1, dtype=np.uint64) * _STEP
        random = mixed(elements[active, None] + serial)
        waits = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        arrivals = times[active, None] + np.cumsum(waits, axis=1) / weights[active, None]
        slots = (mixed(random ^ _STEP) % np.uint64(registers)).astype(np.int64) + owners[active, None] * registers
        times[active] = arrivals[:, -1]
        early = arrivals < first[slots]
        slot, arrival = slots[early], arrivals[early]
        np.minimum.at(first, slot, arrival)
        won = first[slot] == arrival
        signature[slot[won]] = np.broadcast_to(elements[active, None], slots.shape)[early][won]
        latest = first.reshape(sets, registers).max(axis=1)
        active = active[times[active] < latest[owners[active]]]
        done += width
        width = min(64, max(1, done // 2))
    return signature.reshape(sets, registers)
