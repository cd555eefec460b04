"""Join strategies that handle skewed keys and avoid shuffling the large side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    collect_list,
    get,
    inline,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from gridflow.execution import checkpoint_to_scratch, fits_broadcast

# Caps the Bloom filter at 8 MB, giving a false positive rate of about 1% with five million keys.
_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 2


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to its source rows while allowing Spark to split hot keys across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and an
    aggregate on the join key would skip that shuffle. Regenerating its key columns forces the shuffle.
    """
    value_columns = [name for name in aggregated_df.columns if name not in key]
    return df.join(
        aggregated_df.select(inline(array(struct(*key))), *value_columns),
        list(key),
        how,
    )


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in the batch.

    An outer or anti join cannot broadcast its preserved side, so looking up a small batch in a
    large table would shuffle that table. This semi join can broadcast the batch's keys if they fit.
    """
    return broadcast_or_bloom_join(
        stored_df, batch_df.select(*key).distinct(), key, "left_semi"
    )


def broadcast_or_bloom_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``left``, ``left_semi`` or ``left_anti`` join to a smaller DataFrame. Join key types must match.

    If ``right_df`` is too large to broadcast, build a Bloom filter on its keys and shuffle only the left rows that pass.
    """
    right_df = checkpoint_to_scratch(right_df)
    if fits_broadcast(right_df):
        return left_df.join(broadcast(right_df), list(key), how)
    may_match = _bloom_might_contain(right_df, key)
    joined = left_df.where(may_match).join(right_df.hint("merge"), list(key), how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(left_df.where(~may_match), allowMissingColumns=True)
    )


def _bloom_might_contain(df: DataFrame, key: Sequence[str]) -> Column:
    """Build a Bloom filter predicate that matches every key in ``df``, with occasional false positives."""
    num_words = min(df.count() // _KEYS_PER_WORD + 1, _FILTER_WORDS)
    key_hash = xxhash64(*key)
    word_index = pmod(key_hash, num_words)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    zero_words_df = df.sparkSession.range(num_words).select("id", lit(0))
    masks_df = df.select(word_index.alias("word"), bitmask.alias("bits")).union(
        zero_words_df
    )
    words_df = masks_df.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitset = words_df.select(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    return get(bitset, word_index.cast("int")).bitwiseAND(bitmask) == bitmask
