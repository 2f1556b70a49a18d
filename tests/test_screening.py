"""Tests that the bitmap prefilter has no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from stridelake.operators import screening
from stridelake.session import configured
from tests.cluster import NO_BROADCAST_CONF


@pytest.mark.parametrize(
    ("max_words", "most_kept"), [(screening.MAX_WORDS, 2_000), (1, 20_000)]
)
def test_prefilter_has_no_false_negatives_regardless_of_bitmap_size(
    spark, monkeypatch, max_words, most_kept
):
    monkeypatch.setattr(screening, "MAX_WORDS", max_words)
    df = spark.range(20_000).withColumn(
        "key", F.struct(F.nullif("id", F.lit(0)).alias("id"))
    )
    with configured(spark, NO_BROADCAST_CONF):
        candidate_ids = [
            row.id
            for row in screening.prefilter_by_keys(
                df, df.filter("id % 20 = 0"), "key"
            ).collect()
        ]
        assert screening.prefilter_by_keys(df, df.filter("id < 0"), "key").isEmpty()
    assert (
        set(range(0, 20_000, 20)) <= set(candidate_ids)
        and len(set(candidate_ids)) == len(candidate_ids) <= most_kept
    )
