"""Seeded, reproducible random draws as Column expressions.

``rand()`` depends on how rows are split into partitions, so a re-run on
another cluster would draw differently. Every draw here is instead a hash of
the seed, a purpose label and the row's own key, which gives the same value
for the same row wherever and whenever it is computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)
_MASK_48 = (1 << 48) - 1


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def draw_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A 64-bit hash of (seed, purpose, keys); nulls among the keys are distinct from values."""
    parts = []
    for k in _cols(keys):
        parts.extend([k, k.isNull()])
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *parts)


def draw_unit(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) for each row."""
    return F.shiftrightunsigned(draw_hash(seed, purpose, *keys), 11).cast("double") / F.lit(_TWO_53)


def draw_int(low: int, high: int, seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform integer in [low, high] for each row."""
    span = high - low + 1
    return (F.lit(low) + F.floor(draw_unit(seed, purpose, *keys) * F.lit(span))).cast("int")


def scramble(index: Column, seed: int, bits: int = 40) -> Column:
    """A bijection of [0, 2**bits) keyed by the seed: distinct inputs give distinct outputs.

    Each step is invertible modulo 2**bits: multiplication by an odd
    constant, addition of a constant and a xor with a right shift. The
    constants are small enough that products stay below 2**63, so nothing
    overflows under ANSI arithmetic.
    """
    mask_value = (1 << bits) - 1
    mask = F.lit(mask_value)
    mults = {40: (0x2545F5, 0x1B8733), 48: (0x2D45, 0x3A4B)}[bits]
    x = index.cast("long").bitwiseAND(mask)
    offset = (int(seed) * 0x9E3779B1) & mask_value
    for mult in mults:
        x = (x * F.lit(mult) + F.lit(offset)).bitwiseAND(mask)
        x = x.bitwiseXOR(F.shiftright(x, bits // 2))
    return x


def hex_digits(value: Column, digits: int) -> Column:
    """Lower-case hex text of a non-negative long, left-padded with zeros to a fixed width."""
    return F.lower(F.lpad(F.hex(value), digits, "0"))
