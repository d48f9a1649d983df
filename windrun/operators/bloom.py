"""A blocked Bloom filter stored as a DataFrame, for dropping non-matching keys before a shuffle.

Each key sets one bit in each of the eight words of one block (Putze et al., 2007). Each block is a row, so the filter
is built by an aggregation and applied by a broadcast join. Spark's built-in runtime filter is not sufficient: it is
only planned when one side of the join is small and has a selective filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrun.functions.names import join_quoted_names

# Gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the broadcast bit array at 64 MB. Exceeding its capacity only raises the false positive rate.
MAX_BLOCKS = 1 << 20

_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(_bloom_hash, {6 * word}) & 63))" for word in range(8)
]


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Return all rows whose keys are in `keys_df`, plus a few false positives, without shuffling `df`.

    Every column of `keys_df` is a key column. It is scanned twice, or once if `key_count` is given.
    """
    keys = keys_df.columns
    key_count = keys_df.count() if key_count is None else key_count
    num_blocks = min(key_count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    hash_expr = f"xxhash64({join_quoted_names(keys)}) AS _bloom_hash"
    block_expr = f"pmod(xxhash64(_bloom_hash), {num_blocks})"

    # Cast the keys to match `df`, because equal values of different types hash differently.
    cast_keys_df = keys_df.select(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys)
    )
    word_aggs = [
        F.expr(f"bit_or({mask}) AS _bloom_{word}")
        for word, mask in enumerate(_BIT_MASK_EXPRS)
    ]
    bloom_df = (
        cast_keys_df.selectExpr(hash_expr)
        .groupBy(F.expr(f"{block_expr} AS _bloom_block"))
        .agg(*word_aggs)
    )

    all_bits_set = " AND ".join(
        f"(_bloom_{word} & {mask}) != 0" for word, mask in enumerate(_BIT_MASK_EXPRS)
    )
    might_contain = F.expr(f"{block_expr} = _bloom_block AND {all_bits_set}")
    return (
        df.selectExpr("*", hash_expr)
        .join(F.broadcast(bloom_df), might_contain, "left_semi")
        .drop("_bloom_hash")
    )
