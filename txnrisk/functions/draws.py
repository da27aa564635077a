"""Deterministic pseudorandom numbers.

Values come from a hash rather than a stateful generator. They are independent of partitioning, so
a row gets the same value across reruns, task retries and cluster sizes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DRAW_BITS = 53


def hash_row_position(root_uri: str = "") -> Column:
    """Hash a Parquet row's file path and its row index within that file.

    The path is relative to ``root_uri``, so moving the table does not change the hash.
    """
    relative_path = F.substr("_metadata.file_path", F.lit(len(root_uri) + 1))
    return F.xxhash64(relative_path, "_metadata.row_index")


def uniform_draw(key: Column, seed: int) -> Column:
    """Return a uniform value in [0, 1) determined only by the key and seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _DRAW_BITS)
    return bits / float(2**_DRAW_BITS)
