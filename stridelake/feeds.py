"""Schemas and table definitions for the three source feeds."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """A source of JSON records.

    `schema` holds the record's fields under their canonical names, and `max_lengths` the declared string
    length limits. `stored_as` maps field names to typed landing table columns where the two differ.
    """

    name: str
    schema: StructType
    max_lengths: dict[str, int]
    stored_as: dict[str, str] = field(default_factory=dict)
    table_properties: dict[str, str] = field(default_factory=dict)

    @property
    def landing_table(self) -> str:
        return f"{self.name}_landing"

    def folder_in(self, landing_path: str) -> str:
        """Return `landing_path` with the feed name substituted for '{feed}', or otherwise appended as a subfolder."""
        return (
            landing_path.replace("{feed}", self.name)
            if "{feed}" in landing_path
            else f"{landing_path.rstrip('/')}/{self.name}"
        )


def _schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


CUSTOMER = Feed(
    "customer",
    _schema(
        customername=StringType(),
        email=StringType(),
        phone=StringType(),
        birthday=StringType(),
        serialnumber=StringType(),
        registrationdate=LongType(),
        lastupdatedate=LongType(),
        sharewithresearchasofdate=LongType(),
        sharewithpublicasofdate=LongType(),
    ),
    max_lengths={"customername": 100, "email": 255, "phone": 10, "serialnumber": 50},
)

ACCELEROMETER = Feed(
    "accelerometer",
    _schema(
        user=StringType(),
        timestamp=LongType(),
        x=DoubleType(),
        y=DoubleType(),
        z=DoubleType(),
    ),
    max_lengths={"user": 100},
    stored_as={"user": "user_email", "timestamp": "timestamp_ms"},
)

STEP_TRAINER = Feed(
    "step_trainer",
    _schema(
        sensorreadingtime=StringType(),
        serialnumber=StringType(),
        distancefromobject=DoubleType(),
    ),
    max_lengths={"serialnumber": 100},
    table_properties={"has_encrypted_data": "false"},
)

FEEDS = (CUSTOMER, ACCELEROMETER, STEP_TRAINER)
