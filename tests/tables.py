"""Landing tables for tests. All people, devices and readings are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

CUSTOMER_SCHEMA = (
    "customername string, email string, phone string, birthday string, serialnumber string, registrationdate bigint, "
    "lastupdatedate bigint, sharewithresearchasofdate bigint, sharewithpublicasofdate bigint"
)
ACCELEROMETER_SCHEMA = "user string, timestamp bigint, x double, y double, z double"
STEP_TRAINER_SCHEMA = (
    "sensorreadingtime string, serialnumber string, distancefromobject double"
)
LANDED_AT_FIELD = ", landed_at timestamp_ntz"
RAW_LINES_SCHEMA = "file_name string, line_no bigint, raw_line string" + LANDED_AT_FIELD
_SCHEMAS = {
    "customer_landing": CUSTOMER_SCHEMA + LANDED_AT_FIELD,
    "customer_updates": CUSTOMER_SCHEMA + LANDED_AT_FIELD,
    "accelerometer_landing": "user_email string, timestamp_ms bigint, x double, y double, z double"
    + LANDED_AT_FIELD,
    "step_trainer_landing": STEP_TRAINER_SCHEMA + LANDED_AT_FIELD,
    "step_labels": "label_id bigint, serialnumber string, reading_ms bigint, is_step int",
    "customer_json": RAW_LINES_SCHEMA,
    "accelerometer_json": RAW_LINES_SCHEMA,
    "step_trainer_json": RAW_LINES_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

DAY_MS = 86_400_000
# 2024-03-10 00:00 UTC. Daylight saving time starts on this date in Los Angeles, the test session's time zone.
MIDNIGHT_MS = 1_710_028_800_000
NAN, INFINITY = float("nan"), float("inf")
SMALLEST, GREATEST = -(2**63), 2**63 - 1


def at(epoch_ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)


def create_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], arrow_type)
            for i, (name, arrow_type) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def customer(email, serial, consent, updated=100, name=None) -> tuple:
    return name, email, None, None, serial, None, updated, consent, None


def add_landed_at(rows: list[tuple], epoch_ms: int = MIDNIGHT_MS) -> list[tuple]:
    return [(*row, at(epoch_ms)) for row in rows]


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write all eight tables as Parquet and return the directory. Tables not given in `rows` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate small tables with many ties, nulls, duplicates, a hot key, and values at and around every boundary."""
    rng = random.Random(seed)
    choice = rng.choice
    emails = [f"p{n}@mail.test" for n in range(24)] + [
        "åsa@mail.test",
        "\tp1@mail.test",
        "😀",
        "\uffee",
        "",
        "x" * 256,
    ]
    serials = [f"sn-{n}" for n in range(24)] + [
        "sn-ø",
        "sn-1\u00a0",
        "",
        "sn-1",
        "sn-2",
        "s" * 101,
    ]
    birthdays = [
        "1970-01-01",
        "2000-02-29",
        "1900-02-29",
        "1899-12-31",
        "2099-12-31",
        "1980-1-1",
        "1980-01-01\n",
        None,
    ]

    def maybe_replace(value, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.12 else value

    def perturb_key(key: str) -> str | None:
        return maybe_replace(
            choice([key, key, key.upper(), f" {key}  "]), None, key + "\n"
        )

    def generate_landed_at(event_ms: int) -> datetime:
        delay_ms = choice(
            [
                0,
                1,
                600_000,
                600_001,
                9_000_000,
                9_000_000,
                DAY_MS,
                DAY_MS + 1,
                10 * DAY_MS,
                16 * DAY_MS,
                -1,
            ]
        )
        return at(event_ms + delay_ms) + timedelta(microseconds=choice([0, 999]))

    def generate_customer_record() -> tuple:
        n = rng.randrange(len(emails))
        event_ms = MIDNIGHT_MS + choice(
            [-20 * DAY_MS, -6 * DAY_MS, -600_000, -1, 0, 1, 400, 600_000, 3 * DAY_MS]
        )
        return (
            maybe_replace(
                f"Person {n}", None, "é" * 100, "😀" * 101, 'a "quote"\nand a line'
            ),
            perturb_key(emails[n]),
            maybe_replace("5550100000", None, "(555) 010-0000", "  "),
            choice(birthdays),
            perturb_key(
                choice([serials[n]] * 7 + ["default", "default", choice(serials)])
            ),
            choice(
                [
                    MIDNIGHT_MS - 9 * DAY_MS,
                    MIDNIGHT_MS - 9 * DAY_MS - 1,
                    MIDNIGHT_MS,
                    1,
                    0,
                    None,
                    4_102_444_800_000,
                    GREATEST,
                ]
            ),
            maybe_replace(event_ms, None, None, SMALLEST, GREATEST, -1),
            (
                choice([None, 0, -1])
                if n % 7 == 6
                else choice([event_ms, event_ms, event_ms, 1, None, 0, -1])
            ),
            choice([event_ms, None, 0]),
            generate_landed_at(event_ms),
        )

    def generate_axis_value(mean: float) -> float | None:
        edge_cases = [None, NAN, INFINITY, -0.0, 0.0, 16.0, -16.0, 16.001]
        return (
            choice(edge_cases)
            if rng.random() < 0.02
            else round(rng.gauss(mean, 0.2), 1)
        )

    def generate_timestamp_string(event_ms: int) -> str | None:
        iso_timestamp = at(event_ms).isoformat(" ", "milliseconds")
        format_variants = [
            f" {event_ms} ",
            f"0{event_ms}",
            f"{event_ms}\n",
            f"+{event_ms}",
            f"{event_ms}.0",
            iso_timestamp,
            f" {iso_timestamp}",
            iso_timestamp[:-1],
            None,
            "",
        ]
        invalid_timestamps = [
            "2024-02-30 00:00:00.000",
            "2024-03-09 24:00:00.000",
            "2024-03-09 23:59:60.000",
            "n/a",
            "٣",
        ]
        return maybe_replace(
            str(event_ms),
            *format_variants,
            *invalid_timestamps,
            "-1",
            "0",
            "-0",
            str(GREATEST),
            str(SMALLEST),
            str(GREATEST + 1),
        )

    accelerometer_rows, step_trainer_rows, labels = [], [], []
    for _ in range(70):
        n = choice([0, rng.randrange(len(emails)), rng.randrange(len(emails))])
        serial = maybe_replace(
            serials[n], "unregistered-1", "unregistered-2", "default"
        )
        event_ms = (
            MIDNIGHT_MS
            + choice([-8 * DAY_MS, -6 * DAY_MS, 0, 0, DAY_MS, 15 * DAY_MS])
            + choice([-120_000, -60_000, -2_000, 598_000])
        )
        clock_skew_ms = choice([0, 0, 0, 0, 200, -200, 201, 100])
        is_sensor_stuck = rng.random() < 0.3
        for _ in range(rng.randrange(1, 45)):
            event_ms += maybe_replace(400, 1, 1_000, 1_001, 60_000, 60_000, 60_001)
            is_step = rng.random() < 0.3
            timestamp_ms = maybe_replace(
                event_ms,
                event_ms,
                event_ms,
                None,
                -1,
                0,
                SMALLEST,
                GREATEST,
                946_684_800_000,
                4_102_444_799_999,
            )
            user = perturb_key(
                maybe_replace(emails[n], emails[n], "stranger@mail.test")
            )
            accelerometer_rows.append(
                (
                    user,
                    timestamp_ms,
                    generate_axis_value(0),
                    generate_axis_value(0),
                    generate_axis_value(1.4 if is_step else 0.9),
                    generate_landed_at(event_ms),
                )
            )
            distance = maybe_replace(
                round(rng.gauss(190 if is_step else 260, 6)),
                None,
                NAN,
                -1,
                -0.0,
                0,
                900,
                4000,
                4000.5,
            )
            step_trainer_rows.append(
                (
                    generate_timestamp_string(event_ms + clock_skew_ms),
                    perturb_key(serial),
                    100.1 if is_sensor_stuck else distance,
                    generate_landed_at(event_ms),
                )
            )
            labels += [
                (
                    perturb_key(serial),
                    event_ms,
                    maybe_replace(int(is_step), None, 2, 0, 1),
                )
                for _ in range(rng.randrange(3))
            ]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        duplicates = [
            (*row[:-1], row[-1] + timedelta(days=choice([0, 20])))
            for row in rng.sample(rows, len(rows) // 10)
        ]
        return rng.sample(rows + duplicates, len(rows) + len(duplicates))

    def generate_json_lines(field_names: list[str], rows: list[tuple]) -> list[tuple]:
        texts = [
            json.dumps(
                dict(
                    zip(map(choice([str, str.upper, " {} ".format]), field_names), row)
                )
            )
            for row in rows
        ]
        texts = [
            maybe_replace(
                text,
                text,
                text,
                text[:-3],
                text * 2,
                "",
                "[]",
                text[:-1] + ',"a":1,"A":2}',
            )
            for text in texts
        ]
        files = {
            f"f{start}": texts[start : start + 40] for start in range(0, len(texts), 40)
        }
        files |= {"copy": files["f0"], "reversed": files["f0"][::-1]}
        lines = [
            (file_name, line_no, text)
            for file_name, content in files.items()
            for line_no, text in enumerate(content, 1)
        ]
        lines += [
            ("copy with gaps", line_no * 70_000, text)
            for line_no, text in enumerate(files["f40"], -3)
        ]
        return [
            (*line, at(MIDNIGHT_MS + choice([0, DAY_MS, 2 * DAY_MS]))) for line in lines
        ]

    customers = add_duplicates([generate_customer_record() for _ in range(110)])
    customer_fields = [field.split()[0] for field in CUSTOMER_SCHEMA.split(",")]
    return {
        "customer_landing": customers
        + add_landed_at([customer(emails[0], serials[0], MIDNIGHT_MS + 4 * DAY_MS)]),
        "customer_updates": add_duplicates(
            [generate_customer_record() for _ in range(60)]
        ),
        "accelerometer_landing": add_duplicates(accelerometer_rows),
        "step_trainer_landing": add_duplicates(step_trainer_rows),
        "step_labels": [(label_id, *label) for label_id, label in enumerate(labels)],
        "customer_json": generate_json_lines(customer_fields, customers),
        "accelerometer_json": generate_json_lines(
            ["user", "timeStamp", "x", "y", "z"], accelerometer_rows
        ),
        "step_trainer_json": generate_json_lines(
            ["sensorReadingTime", "serialNumber", "distanceFromObject"],
            step_trainer_rows,
        ),
    }
