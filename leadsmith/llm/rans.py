"""Range asymmetric numeral system over token ids, with interleaved lanes.

A table of symbol frequencies that add up to 2**SCALE_BITS is shared by many
blocks. Within a block, id ``i`` belongs to lane ``i % lanes``; numpy moves all
lanes one id ahead at a time. Each lane has a 64-bit state and puts out 32-bit
words when it grows too large. Blocks don't depend on each other.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
MAX_LANES = 2048
IDS_A_LANE = 256
_U = np.uint64
_LOW = _U(1 << 32)
_WORD_BITS = _U(32)
_SCALE = _U(SCALE_BITS)
_ROOM = _U(64 - SCALE_BITS)


def scaled_counts(counts: np.ndarray) -> np.ndarray:
    """Counts in proportion with the sum 2**SCALE_BITS; every symbol that occurs keeps at least 1."""
    total = 1 << SCALE_BITS
    scaled = np.where(counts > 0, np.maximum(1, np.floor(counts * (total / max(counts.sum(), 1)))), 0).astype(np.int64)
    order = np.argsort(-scaled, kind="stable")
    spare = total - int(scaled.sum())
    if spare >= 0:
        scaled[order[0]] += spare
    else:  # many rare symbols were raised to 1: take from the most frequent
        room = np.maximum(scaled[order] - 1, 0)
        taken = np.minimum(np.cumsum(room), -spare)
        scaled[order] -= np.diff(np.r_[0, taken])
    return scaled


def lanes_for(n: int) -> int:
    return max(1, min(MAX_LANES, n // IDS_A_LANE))


def encode(symbols: np.ndarray, freq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(states, words) of one block; ``freq`` comes from scaled_counts."""
    lanes = lanes_for(len(symbols))
    below = np.cumsum(freq) - freq
    f, c = freq[symbols].astype(_U), below[symbols].astype(_U)
    state, out = np.full(lanes, _LOW), []
    for start in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        fs, cs = f[start : start + lanes], c[start : start + lanes]
        x = state[: len(fs)]
        full = (x >> _ROOM) >= fs
        out.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD_BITS, x)
        whole = x // fs
        state[: len(fs)] = (whole << _SCALE) + (x - whole * fs) + cs
    return state, np.concatenate(out[::-1]) if out else np.empty(0, "<u4")


def slots(freq: np.ndarray) -> np.ndarray:
    """Symbol of each of the 2**SCALE_BITS slots."""
    return np.repeat(np.arange(len(freq), dtype=np.uint32), freq)


def decode(n: int, states: np.ndarray, words: np.ndarray, freq: np.ndarray, slot_symbol: np.ndarray) -> np.ndarray:
    """The ``n`` symbols of one block."""
    lanes, state, at = lanes_for(n), states.astype(_U), 0
    f, c = freq.astype(_U), (np.cumsum(freq) - freq).astype(_U)
    out, mask = np.empty(n, np.uint32), _U((1 << SCALE_BITS) - 1)
    for start in range(0, n, lanes):
        x = state[: min(lanes, n - start)]
        slot = x & mask
        symbol = slot_symbol[slot.astype(np.int64)]
        out[start : start + lanes] = symbol
        x = f[symbol] * (x >> _SCALE) + slot - c[symbol]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD_BITS) | words[at : at + len(low)]
        at += len(low)
        state[: len(x)] = x
    return out
