"""Tests for reading raw JSON. All lines are synthetic, and many are deliberately malformed."""

import json
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stridelake.audits import json_feeds
from stridelake.definitions import build_definition_sql
from stridelake.feeds import ACCELEROMETER, FEEDS
from stridelake.plans import ingest
from stridelake.plans.publishing import raw_feed_tables
from stridelake.plans.refresh import refresh_zones_from_json
from stridelake.session import configured
from stridelake.sources.json_lines import (
    parse_lines,
    read_with_schema,
    read_with_inferred_schema,
    read_lines,
    read_numbered_lines,
    parse_records,
    typed_records,
)
from stridelake.sources.json_views import build_records_query
from stridelake.sources.lake import Lake
from stridelake.sources.landing import LandingTables
from tests import plain_json
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.tables import create_df, add_landed_at, write_tables

JSON_VALUES = [
    *"0 -0 17 -17 017 +1 1. .5 1.0 1e3 1E+3 1e 1e999 -1e999 1e-999 - 0x10 1d NaN Infinity true false null nul".split(),
    *"9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809 0.1234567890123456789".split(),
    "1" * 400,
    "1" * 1200,
    "",
]
JSON_VALUES += [f'"{value}"' for value in JSON_VALUES] + [
    f'"  {value} "' for value in JSON_VALUES
]
JSON_VALUES += r""" "\t1" "1\n" "\u0031" "'1" "a\"b" "a\\" "\x" "\u12" "\'" "\/" "\ud83d\ude00" "é" "$1" 'a' """.split()
JSON_VALUES += [
    '"a\tb"',
    '"\x00"',
    '"\u2028"',
    '"\\\u2028"',
    '"[1]"',
    '"{}"',
    '"end"',
    '"a',
    "[]",
    "[1,]",
    "[1,2]",
    "{}",
]
JSON_VALUES += [
    '{"x":1,"x":2}',
    '{"a":[{"b":"\t"}]}',
    '["\\q"]',
    "[[[]]",
    '{"a":}',
    "[1}",
    '","x":"5',
]
JSON_LINES = [f'{{"user":{v},"timeStamp":{v},"x":{v},"y":1}}' for v in JSON_VALUES] + [
    f'{{"other":{v}}}' for v in JSON_VALUES
]
JSON_LINES += JSON_VALUES + [
    *(
        " ",
        "\t\r\n",
        "\u00a0",
        "\f",
        "{",
        "}",
        "{}}",
        "{}]",
        "{},",
        "{},{}",
        "{}{}",
        "{} 1",
        "1 2",
        "1,2",
        '[{"x":1}]',
    ),
    *(
        '{"x":1,}',
        '{,"x":1}',
        "{x:1}",
        '{"x" 1}',
        '{"x":1 "y":2}',
        '{"x":1}//',
        '\ufeff{"x":1}',
        '\f{"x":1}',
    ),
    *(
        ' \t{ "x" : 1 ,\n"y":2 }\r',
        '{"\\u0078":1}',
        '{"\\tX\u00a0":1}',
        '{"":1}',
        '{"":1," ":2}',
        '{"end":0}',
    ),
    *(
        '{"x":1,"x":1}',
        '{"x":1," X":null}',
        '{"a":1,"\\u0041":2}',
        '{"É":1,"é":2}',
        '{"app":{"x":5},"y":2}',
    ),
    *(
        '{},{"end":0}]}',
        '{}],"items":[{}',
        '1,"end"]}',
        '{"broken":"no"}',
        '{"x":1}\x00',
        '{"z":3,"y":2,"x":1}',
    ),
    *(
        '{"user":"a: b, c}","x":1}',
        '{"user":":","x":":"}',
        '{"user":"x",": 5":1}',
        '{"a":"x","user":": 1,"}',
    ),
    *(
        '{" User ": "İÅ", " X ": -0.0}\r',
        '{"user":"null","x":null}',
        '{"x":1, }',
        '{"x":1}"y":2}',
        '{"x":1,"y":2',
    ),
    *(
        '{"x":1,"b":1,"c":2,"B":3}',
        '{"x":1,"b":"\u2028","B":3}',
        '{"x":1,"b":"b"}',
        '{"y":1,"b":TRUE}',
        '{"x":NULL}',
    ),
    *(
        '{"x":1,"b":1,"y":2}',
        '{"x":1}\n',
        '{":5,":1,":6,":2}',
        '{"a\\":5,":1}',
        '{"x":1":"a"}',
        "\n" * 5 + "}",
    ),
]


def assert_matches_python_parser(spark, lines):
    reasons = [(line, plain_json.parse(line)[0]) for line in lines]
    records = [
        (n, line, plain_json.record(line, ACCELEROMETER))
        for n, line in enumerate(lines)
    ]
    for expected_schema in (None, ACCELEROMETER.schema):
        parsed_df = parse_lines(
            create_df(spark, "n bigint, raw_line string", list(enumerate(lines))),
            expected_schema,
        )
        assert_rows(parsed_df.select("raw_line", "reason"), reasons)
        assert_rows(
            typed_records(parsed_df, ACCELEROMETER.schema, "n", "raw_line"),
            [(n, line, *values) for n, line, values in records if values],
        )
    lines_df = create_df(
        spark,
        "feed string, raw_line string",
        [(ACCELEROMETER.name, line) for line in lines],
    )
    assert_rows(
        json_feeds.infer_schemas(lines_df),
        infer_expected_schemas({ACCELEROMETER: lines}),
    )


def test_edge_cases_match_python_parser(spark):
    assert_matches_python_parser(spark, JSON_LINES)


def test_very_long_lines(spark):
    long_text = json.dumps('ab"\\' * 100_000)
    many_fields = json.dumps({f"f{n}": n for n in range(20_000)} | {"x": 1})
    assert_matches_python_parser(
        spark, [f'{{"user":{long_text}}}', f'{{"user":{long_text[:-1]}', many_fields]
    )


OVERSIZE_FIELDS = {
    "number": lambda: '"big":' + "1" * 100_001,
    "string": lambda: f'"big":"{"a" * 21_000_000}"',
    "name": lambda: f'"{"n" * 60_000}":1',
    "escaped name": lambda: json.dumps('"😀' * 30_000) + " :1",
    "nesting": lambda: '"deep":' + "[" * 1_000 + "]" * 1_000,
}


@pytest.mark.parametrize("kind", OVERSIZE_FIELDS)
def test_oversize_field_in_any_position_does_not_drop_record(spark, tmp_path, kind):
    field = OVERSIZE_FIELDS[kind]()
    (tmp_path / "a.json").write_text(
        f'{{"x":1,{field}}}\n{{{field},"x":2}}\n{{{field},"x":3'
    )
    input_dir = str(tmp_path)
    schema = ACCELEROMETER.schema
    for records_df in (
        parse_records(read_lines(spark.read, input_dir), schema),
        spark.sql(build_records_query(input_dir, schema)),
    ):
        assert_rows(records_df.select("x"), [(1.0,), (2.0,)])


def test_nesting_over_1000_levels_is_malformed_in_any_position(spark):
    field = '"deep":' + "[" * 1_001 + "]" * 1_001
    lines_df = create_df(
        spark, "raw_line string", [(f'{{"x":1,{field}}}',), (f'{{{field},"x":2}}',)]
    )
    assert_rows(
        parse_lines(lines_df, ACCELEROMETER.schema).select("reason"),
        [("malformed",)] * 2,
    )


@st.composite
def damaged_objects(draw):
    names = st.sampled_from(["user", "USER", " x", "x", "y", "timeStamp", "é", ""])
    scalars = st.sampled_from(JSON_VALUES) | (
        st.integers() | st.floats() | st.text(max_size=6)
    ).map(json.dumps)
    members = draw(st.lists(st.tuples(names, scalars), max_size=4))
    line = "{" + ",".join(f'"{name}":{value}' for name, value in members) + "}"
    position = draw(st.integers(0, len(line)))
    inserted_char = draw(st.sampled_from(["", "", "", "", *'"\\{}[],: \t1']))
    return line if "\\ud" in line else line[:position] + inserted_char + line[position:]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_objects(), min_size=100, max_size=100))
def test_fuzzed_lines_match_python_parser(spark, lines):
    assert_matches_python_parser(spark, lines)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_ingest_stores_records_and_counts_skipped_lines(spark, data_dir, lake, feed):
    records = plain_json.read_archived_records(data_dir, feed)
    assert_rows(
        getattr(ingest, f"{feed.name}_ingest")(spark, data_dir, lake.root), records
    )
    line_count = len(plain_json.read_archived_lines(data_dir, feed))
    assert lake.table(f"{feed.name}_records").notes()["report"] == {
        "lines": line_count,
        "skipped": line_count - len(records),
    }


def test_quarantine_contains_all_rejected_lines(spark, data_dir):
    lines = [
        (feed.name, *line)
        for feed in FEEDS
        for line in plain_json.read_archived_lines(data_dir, feed)
    ]
    classified_lines = [
        (feed, name, line_no, plain_json.parse(line)[0], line)
        for feed, name, line_no, line in lines
    ]
    assert_rows(
        ingest.landing_quarantine(spark, data_dir),
        [row for row in classified_lines if row[3]],
    )


def test_refresh_from_json_matches_refresh_from_typed_records(
    spark, data_dir, tmp_path
):
    typed_rows = {
        f.landing_table: add_landed_at(
            [row[2:] for row in plain_json.read_archived_records(data_dir, f)]
        )
        for f in FEEDS
    }
    curated_df = refresh_zones_from_json(spark, data_dir, str(tmp_path / "lake"))
    assert not curated_df.isEmpty()
    assert_matches_sql(
        curated_df,
        build_definition_sql("machine_learning_curated"),
        write_tables(tmp_path, **typed_rows),
    )
    assert Lake(spark, str(tmp_path / "lake")).zone("accelerometer_trusted").notes()[
        "report"
    ]["skipped_lines"] == (
        len(plain_json.read_archived_lines(data_dir, ACCELEROMETER))
        - len(typed_rows[ACCELEROMETER.landing_table])
    )


def test_byte_order_mark_invalidates_line_even_at_start_of_file(spark, tmp_path):
    lines = add_landed_at([("a", 1, '\ufeff{"x":1}'), ("a", 2, '{"x":2}')])
    landing_dir = ingest.unpack_archive(
        LandingTables(spark, write_tables(tmp_path, accelerometer_json=lines))
    )
    assert_rows(
        ingest.JsonLanding(spark, landing_dir).records(ACCELEROMETER).select("x"),
        [(2.0,)],
    )
    assert_rows(ingest.accelerometer_ingest(spark, str(tmp_path)).select("x"), [(2.0,)])


def test_raw_feed_view_matches_python_parser_on_edge_cases(spark, tmp_path):
    lines = [line for line in JSON_LINES if "\n" not in line]
    (tmp_path / "a.json").write_bytes("\n".join(lines).encode())
    records = filter(None, (plain_json.record(line, ACCELEROMETER) for line in lines))
    assert_rows(
        spark.sql(build_records_query(str(tmp_path), ACCELEROMETER.schema)), records
    )


def test_raw_feed_tables_match_ingested_records(spark, data_dir):
    expected = []
    for feed in FEEDS:
        records = plain_json.read_archived_records(data_dir, feed)
        for ordinal, name in enumerate(feed.schema.names, start=1):
            non_nulls = [
                record[ordinal + 1]
                for record in records
                if record[ordinal + 1] is not None
            ]
            expected.append(
                (
                    feed.landing_table,
                    name,
                    ordinal,
                    len(records),
                    len(non_nulls),
                    len(set(non_nulls)),
                )
            )
    assert_rows(raw_feed_tables(spark, data_dir), expected)


def test_reads_subdirectories_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.json").write_bytes(b'{"x":1}\r\n\r\n{"x":\r2}\n{"x":3}')
    records_df = parse_records(
        read_lines(spark.read, str(tmp_path)), ACCELEROMETER.schema
    )
    assert_rows(records_df.select("x"), [(1.0,), (2.0,), (3.0,)])


def test_reads_directory_with_declared_or_inferred_schema(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"x":1," Extra":"a"}\n{"x":2.5}\n')
    assert_rows(
        read_with_schema(spark, str(tmp_path), ACCELEROMETER.schema).select("x", "y"),
        [(1.0, None), (2.5, None)],
    )
    assert read_with_inferred_schema(spark, str(tmp_path)).dtypes == [
        ("extra", "string"),
        ("x", "double"),
    ]
    (tmp_path / "b.json").write_text('{"x":')
    with pytest.raises(Exception, match="b.json"):
        read_with_schema(spark, str(tmp_path), ACCELEROMETER.schema).collect()


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for subdir, line_count in {"long": 3_000, "short": 3}.items():
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "same.json").write_text(
            "\n".join(map(str, range(1, line_count + 1)))
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert_rows(
        lines_df.select("line_no", "raw_line"),
        [(n, str(n)) for n in [*range(1, 3_001), 1, 2, 3]],
    )


def _infer_type(value) -> str:
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {
        float: "double",
        str: "string",
        bool: "boolean",
        list: "array",
        plain_json.ObjectMembers: "struct",
    }[type(value)]


def infer_expected_schemas(lines_by_feed):
    for feed, lines in lines_by_feed.items():
        fields = defaultdict(list)
        for reason, members in map(plain_json.parse, lines):
            for name, value in [] if reason else members:
                fields[name.strip().lower()].append((name, value))
        for name, occurrences in fields.items():
            types = [
                _infer_type(value) for _, value in occurrences if value is not None
            ]
            numeric_count = types.count("bigint") + types.count("double")
            common_type = (
                types[0]
                if len(set(types)) == 1
                else "double" if types and numeric_count == len(types) else "string"
            )
            spelling_count = len({spelling for spelling, _ in occurrences})
            is_declared = name in feed.schema.names
            yield feed.name, name, spelling_count, len(
                occurrences
            ), numeric_count, types.count("string"), common_type, is_declared


def test_schema_inference(spark, data_dir):
    lines = {
        feed: [line for _, _, line in plain_json.read_archived_lines(data_dir, feed)]
        for feed in FEEDS
    }
    assert_rows(
        json_feeds.landing_schema_inference(spark, data_dir),
        infer_expected_schemas(lines),
    )


def test_schema_inference_handles_all_value_types(spark):
    lines = JSON_LINES + [
        f'{{"field {n}":{value}}}' for n, value in enumerate(JSON_VALUES)
    ]
    lines_df = create_df(
        spark,
        "feed string, raw_line string",
        [(ACCELEROMETER.name, line) for line in lines],
    )
    assert_rows(
        json_feeds.infer_schemas(lines_df),
        infer_expected_schemas({ACCELEROMETER: lines}),
    )


def filled_fields(line: str) -> dict:
    return {
        name: value for name, value in json.loads(line).items() if value is not None
    }


def test_preview_shows_first_five_objects(spark, data_dir):
    expected = {}
    for feed in FEEDS:
        objects = [
            row
            for row in plain_json.read_archived_lines(data_dir, feed)
            if plain_json.parse(row[2])[1] is not None
        ]
        expected |= {
            (feed.name, name, line_no): filled_fields(line)
            for name, line_no, line in objects[:5]
        }
    preview_rows = collect_rows(json_feeds.landing_preview(spark, data_dir))
    assert {row[:3]: filled_fields(row[3]) for row in preview_rows} == expected


def test_preview_preserves_values_of_edge_case_records(spark):
    lines = [
        '{"a":1,"A":"two","a.b`":[1,{"c":2.5}],"_corrupt_record":7,"":true}',
        '{"a":9007199254740993,"mixed":1.5,"big":123456789012345678901234567890123456789012345}',
        '{"mixed":"text","nested":{"k":1,"k":2},"none":null}',
        "{}",
    ]
    schema = "feed string, file_name string, line_no bigint, raw_line string"
    preview_df = json_feeds.preview(
        create_df(
            spark, schema, [("f", "file", n, line) for n, line in enumerate(lines)]
        )
    )
    assert [filled_fields(row[3]) for row in sorted(collect_rows(preview_df))] == list(
        map(filled_fields, lines)
    )


def test_preview_skips_any_number_of_malformed_lines(spark):
    lines = [("f", "file", n, "{}" if n % 300 == 0 else "{") for n in range(2_000)]
    preview_df = json_feeds.preview(
        create_df(
            spark,
            "feed string, file_name string, line_no bigint, raw_line string",
            lines,
        )
    )
    assert_rows(preview_df.select("line_no"), [(0,), (300,), (600,), (900,), (1_200,)])
