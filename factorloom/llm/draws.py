"""Deterministic random numbers that are stable across task retries and repartitioning."""

from factorloom.functions.sql import double, text


def uniform(salt: str, seed: int, key: str = "doc_id") -> str:
    """Return SQL for a uniform value in the open interval (0, 1). Different salts give independent values."""
    return f"((shiftrightunsigned(xxhash64({text(salt)}, {seed}L, {key}), 12) + 0.5D) / {double(2**52)})"
