"""Python reference implementation of the JSON Lines parsing rules, used to verify the Spark expressions."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

from stridelake.feeds import Feed


class ObjectMembers(list):
    """The key-value pairs of a JSON object, including duplicate keys."""


def _reject_constant(constant: str):
    raise ValueError(constant)


def parse(line: str) -> tuple[str | None, ObjectMembers | None]:
    """Return the line's rejection reason (None if valid) and its members (None if not a JSON object)."""
    if not line.strip(" \t\r\n"):
        return "blank", None
    try:
        value = json.loads(
            line, object_pairs_hook=ObjectMembers, parse_constant=_reject_constant
        )
    except ValueError:
        return "malformed", None
    if not isinstance(value, ObjectMembers):
        return "not_object", None
    return (
        "name_clash"
        if len({name.strip().lower() for name, _ in value}) < len(value)
        else None
    ), value


def typed(value, data_type: str):
    if data_type == "string":
        return str(value) if type(value) in (str, int) else None
    if isinstance(value, str) and re.fullmatch(
        r" *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *", value
    ):
        value = json.loads(value)
    if data_type == "bigint":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    return (
        float(str(value))
        if type(value) in (int, float) and math.isfinite(float(str(value)))
        else None
    )


def record(line: str, feed: Feed) -> tuple | None:
    rejection_reason, members = parse(line)
    if rejection_reason:
        return None
    values = {name.strip().lower(): value for name, value in members}
    return tuple(
        typed(values.get(f.name), f.dataType.simpleString()) for f in feed.schema
    )


def read_archived_lines(data_dir: str, feed: Feed) -> list[tuple[str, int, str]]:
    rows = pq.read_table(f"{data_dir}/{feed.name}_json.parquet").to_pylist()
    return sorted((row["file_name"], row["line_no"], row["raw_line"]) for row in rows)


def read_archived_records(data_dir: str, feed: Feed) -> list[tuple]:
    """Return each valid record in a feed's archive, prefixed with its file name and line number."""
    parsed = (
        (file_name, line_no, record(line, feed))
        for file_name, line_no, line in read_archived_lines(data_dir, feed)
    )
    return [
        (file_name, line_no, *values) for file_name, line_no, values in parsed if values
    ]
