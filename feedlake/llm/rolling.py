"""Hashes of all runs of k symbols, and the choice of one of them per window."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_POSITION_BITS = 20
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    """Have the first ``n`` powers of the base and of its inverse at hand."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << n.bit_length()
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            globals()[name] = np.multiply.accumulate(factors)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (one to one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``symbols[start:end]`` for every pair; equal runs of symbols have equal hashes."""
    n = len(symbols)
    _grow(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * _powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def gram_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive symbols, in order."""
    n = len(symbols) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    _grow(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers[: len(symbols)], out=sums[1:])
    return mix((sums[k:] - sums[:-k]) * _inverses[:n])


def byte_symbols(data: bytes | np.ndarray) -> np.ndarray:
    """One random 64-bit symbol for each byte."""
    return _SYMBOLS[np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data]


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` hashes, the position of its least one, the rightmost of equals.

    Hashes are compared by their upper 44 bits.  A list shorter than the window
    counts as one window.
    """
    n = len(hashes)
    if not n:
        return np.zeros(0, np.int64)
    low = (1 << _POSITION_BITS) - 1
    at = np.arange(n, dtype=np.uint64)
    # The lower bits hold the position counted backwards: of equal hashes the last is least.
    least = (hashes & ~np.uint64(low)) | (np.uint64(low) - (at & np.uint64(low)))
    span, window = 1, min(window, n)
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    first = np.arange(len(least), dtype=np.int64)
    back = low - (least & np.uint64(low)).astype(np.int64)
    return first + ((back - first) & low)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that are the least of some window, each once, ascending."""
    chosen = window_minima(hashes, window)
    return chosen[np.flatnonzero(np.diff(chosen, prepend=-1))]
