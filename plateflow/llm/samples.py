"""Bounded samples of rows, chosen by a hash of their key."""

from __future__ import annotations


def hash_bound(size: int, sample: int) -> int:
    """The largest ``xxhash64`` to take, so that about ``sample`` of ``size`` rows are taken, or all if there are no more."""
    return (1 << 63) - 1 if size <= sample else (sample << 64) // size - (1 << 63)
