"""Join prefilters that avoid shuffling wide rows with no matching key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import lookup_join
from stridelake.operators.sizes import fits_broadcast

BITS_PER_KEY = 32
# Caps the size of the broadcast bitmap. Exceeding its key capacity only raises the false positive rate.
MAX_WORDS = 2**20


def _split_by_bitmap(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a single-hash Bloom filter of `lookup`."""
    n_words = min(lookup.count() * BITS_PER_KEY // 64 + 1, MAX_WORDS)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def prefilter_by_keys(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter rows to the keys in the materialised `lookup` without a shuffle. May include false positives."""
    return split_by_prefilter(rows, lookup, key)[0]


def split_by_prefilter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass `prefilter_by_keys` and the rest. Rows with the same key stay together."""
    if fits_broadcast(lookup):
        return lookup_join(rows, lookup, key, "left_semi"), lookup_join(
            rows, lookup, key, "left_anti"
        )
    return _split_by_bitmap(rows, lookup, key)


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` against a materialised `lookup`, keeping most unmatched rows out of the shuffle."""
    if fits_broadcast(lookup):
        return lookup_join(rows, lookup, key, how)
    candidates_df, unmatched_df = _split_by_bitmap(rows, lookup, key)
    joined_df = lookup_join(candidates_df, lookup, key, how)
    if how in ("inner", "left_semi"):
        return joined_df
    lookup_fields = joined_df.schema.fields[len(rows.columns) :]
    return joined_df.union(
        unmatched_df.select(
            "*", *(F.lit(None).cast(field.dataType) for field in lookup_fields)
        )
    )
