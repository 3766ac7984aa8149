"""Serialize lists of short strings or numbers compactly to reduce sort and shuffle cost."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.schemas import DECIMAL_TYPE

SEPARATOR = "\x1f"


def pack(strings: Column) -> Column:
    """Pack a string array into a delimited string. Packed values are equal iff the arrays are.

    In a shuffle, an array uses 16 bytes even for a count of a few digits. Arrays that would not
    round-trip (empty, or containing a null, the separator or invalid UTF-8) are stored unchanged.
    """
    joined = F.concat_ws(SEPARATOR, strings)
    is_packable = (
        (F.array_size(strings) > 0)
        & ~F.array_join(strings, "", null_replacement=SEPARATOR).contains(SEPARATOR)
        & F.is_valid_utf8(joined)
    )
    return F.struct(
        F.when(is_packable, joined).alias("joined"),
        F.when(~is_packable, strings).alias("apart"),
    )


def unpack(packed: Column) -> Column:
    """Restore the array serialized by :func:`pack`."""
    return F.coalesce(F.split(packed["joined"], SEPARATOR), packed["apart"])


def pack_numbers(columns: Sequence[str]) -> Column:
    """Pack numeric columns losslessly into one string. Strings are equal iff the numbers are.

    In a shuffle, a high-precision decimal takes 24 bytes regardless of its value.
    """
    strings = F.array(
        *[F.col(column).cast(DECIMAL_TYPE).cast("string") for column in columns]
    )
    return F.replace(
        F.array_join(strings, SEPARATOR, null_replacement=""), F.lit(".000000")
    )


def unpack_number(packed: Column, position: int) -> Column:
    """Extract the number at a zero-based position from the output of :func:`pack_numbers`."""
    return F.split_part(packed, F.lit(SEPARATOR), F.lit(position + 1)).try_cast(
        DECIMAL_TYPE
    )
