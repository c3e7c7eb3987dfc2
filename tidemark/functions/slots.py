"""Bitmap slot of a user id for bounded-memory visitor counting.

The slot folds the id's decimal text: ``h = h * multiplier + code(char)`` from
``h = 0``, then keeps ``h mod 2**bits``. Reducing modulo ``2**bits`` after each
step gives the same result as exact arithmetic (the modulus is a power of two)
and keeps every intermediate value small, so no step can overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The visitor bitmap has 2**29 slots and the hash multiplies by 61 per character.
DEFAULT_BITS = 29
DEFAULT_MULTIPLIER = 61


def bitmap_slot(user_id: Column, bits: int = DEFAULT_BITS, multiplier: int = DEFAULT_MULTIPLIER) -> Column:
    """Slot in ``[0, 2**bits)`` of a bigint id, from its decimal text."""
    modulus = 1 << bits
    if modulus * multiplier + 0x10FFFF >= 1 << 63:
        raise ValueError("bits too large for exact 64-bit folding")
    chars = F.split(user_id.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda h, ch: F.pmod(h * multiplier + F.ascii(ch), F.lit(modulus)),
    )
