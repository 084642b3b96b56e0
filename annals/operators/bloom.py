"""Bloom filtering to reduce a large table before a join without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, shiftrightunsigned

# The filter has at most 2**20 64-bit blocks regardless of key count, so it can always be
# broadcast. With five million keys the false positive rate is about 1%.
_CELL_BITS = 20
_BITS_PER_KEY = 4


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` with a blocked Bloom filter. May keep false positives."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in key)})"
    block_index = shiftrightunsigned(expr(hash_sql), 64 - _CELL_BITS)
    bit_positions = (f"int({hash_sql} >> {6 * i} & 63)" for i in range(_BITS_PER_KEY))
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    bloom_filter = keys_df.groupBy(block_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (col("_cell") == block_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "semi")
