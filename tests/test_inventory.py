"""Tests for the personal data inventory on moderately large zones. All readings are synthetic."""

import random
from pathlib import Path

from stridelake.audits.stored_zones import personal_data_inventory
from tests.compare import assert_rows
from tests.tables import MIDNIGHT_MS, customer, add_landed_at, write_tables


def test_large_inventory_is_exact_with_bounded_checkpoint_bytes_per_reading(
    spark, tmp_path
):
    n, rng = 200_000, random.Random(0)
    timestamps = [MIDNIGHT_MS + 400 * i + rng.randrange(400) for i in range(n)]
    data_dir = write_tables(
        tmp_path,
        customer_landing=add_landed_at([customer("u", "s", 1)]),
        accelerometer_landing=add_landed_at(
            [("u", ms, 0.0, 0.0, rng.randrange(2_000) / 1_000) for ms in timestamps]
        ),
        step_trainer_landing=add_landed_at(
            [(str(ms), "s", rng.randrange(3_000) / 10) for ms in timestamps]
        ),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    assert_rows(personal_data_inventory(spark, data_dir), [("u", 1, n, 1, n, n)])
    assert (
        sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("part-*")) - existing_files
        )
        < 80 * n
    )
