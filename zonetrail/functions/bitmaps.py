"""Column expressions that encode integer sets as bitmaps of 64-bit words.

Each integer maps to one bit in one block. Grouping by block and aggregating with ``bit_or`` packs up to
64 consecutive integers, regardless of duplicates, into one fixed-size row before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, shiftright

BLOCK_SIZE = 64


def block_index(value: Column | str) -> Column:
    """Return the index of the block that contains ``value``."""
    return shiftright(value, 6)


def bit_mask(value: Column | str) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(value, lit(BLOCK_SIZE)).cast("int")
    )


def block_contains(block: Column, bitmap: Column, value: Column | str) -> Column:
    """Return whether the block's bitmap contains ``value``. A null value never matches."""
    return block_index(value).eqNullSafe(block) & (
        bitmap.bitwiseAND(bit_mask(value)) != 0
    )
