"""Pseudo-random values that depend only on a row's content.

Unlike ``rand()``, they do not change with partitioning or when a lost task is run again.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from trackcast.functions.scalar import ColumnOrName, as_column


def portable_hash(col: ColumnOrName, salt: str) -> Column:
    """The first 32 bits of the MD5 of ``<salt>:<value>``, which any other system can reproduce."""
    digest = md5(concat(lit(f"{salt}:"), as_column(col).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")


def hash_bucket(buckets: Column | int, salt: str, *cols: ColumnOrName) -> Column:
    """A number from 0 to ``buckets`` - 1. Different salts give independent numbers."""
    return pmod(xxhash64(lit(salt), *cols), lit(buckets)).cast("int")


def hash_fraction(salt: str, *cols: ColumnOrName) -> Column:
    """A number spread evenly over [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(salt), *cols), 11) / float(2**53)
