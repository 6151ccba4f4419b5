"""Reading the bitmaps that Spark's ``bitmap_construct_agg`` makes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_bit(bits: Column, position: Column) -> Column:
    """Whether the bit at ``position`` is set; each byte holds its lowest position in its lowest bit."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1
