import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockflow.functions import dates, quantities, text
from stockflow.functions import json as strict_json


def assert_function_results(spark, func, input_type, cases):
    df = spark.createDataFrame([(value,) for value, _ in cases], f"value {input_type}")
    assert [row[0] for row in df.select(func(col("value"))).collect()] == [
        expected for _, expected in cases
    ]


def test_serial_to_date(spark):
    assert_function_results(
        spark,
        dates.serial_to_date,
        "double",
        [
            (45460.0, date(2024, 6, 17)),
            (45460.99, date(2024, 6, 17)),
            (-0.5, date(1899, 12, 29)),
            (0.0, date(1899, 12, 30)),
            (60.0, date(1900, 2, 28)),
            (61.0, date(1900, 3, 1)),
            (-693593.0, date.min),
            (2958465.9, date.max),
            *(
                (invalid, None)
                for invalid in (
                    -693593.1,
                    2958466.0,
                    1e300,
                    float("-inf"),
                    float("nan"),
                    None,
                )
            ),
        ],
    )


def test_cell_to_date(spark):
    invalid_cells = [
        "",
        "soon",
        "2024-02-30",
        "2024-6-17",
        "0000-01-01",
        " 45460",
        "45460\n",
        "4e4",
        "NaN",
        "9" * 400,
    ]
    assert_function_results(
        spark,
        dates.cell_to_date,
        "string",
        [
            *(
                (cell, date(2024, 6, 17))
                for cell in ("45460", "045460.25", "2024-06-17")
            ),
            ("-0.5", date(1899, 12, 29)),
            *(
                (cell, None)
                for cell in [*invalid_cells, "2024-06-17T00:00", "٤٥", None]
            ),
        ],
    )


def test_cell_to_qty(spark):
    assert_function_results(
        spark,
        quantities.cell_to_qty,
        "string",
        [
            ("3", 3),
            ("-3.00", -3),
            ("9007199254740993", 2**53 + 1),
            *((cell, None) for cell in ("2.5", "1e2", " 3", "n/a", "", "9" * 20, None)),
        ],
    )


def test_parses_iso_timestamps(spark):
    assert_function_results(
        spark,
        dates.iso_time,
        "string",
        [
            ("2024-06-17T01:02:03.004", datetime(2024, 6, 17, 1, 2, 3, 4000)),
            ("2024-06-17", datetime(2024, 6, 17)),
            *(
                (value, None)
                for value in (
                    "2024",
                    "2024-06-17T25:00:00",
                    "2024-06-17T01:02:03Z",
                    "now",
                    None,
                )
            ),
        ],
    )


def test_extracts_first_date_from_path(spark):
    assert_function_results(
        spark,
        dates.date_in_path,
        "string",
        [
            ("/in/Export_2024-06-17.xlsx", "2024-06-17"),
            ("/in/2023-01-05/Export 2024-06-17.xlsx", "2023-01-05"),
            ("x19999-99-999", "9999-99-99"),
            ("/in/Export.xlsx", None),
        ],
    )


@pytest.mark.parametrize(
    ("arguments", "start", "end"),
    [
        ({"as_of": "2024-06-19"}, "2024-06-17", "2024-06-23"),
        ({"as_of": datetime(2024, 6, 23, 23, 59)}, "2024-06-17", "2024-06-23"),
        ({"as_of": date(2025, 1, 1)}, "2024-12-30", "2025-01-05"),
        ({"as_of": "2024-06-19", "start": "2024-01-01"}, "2024-01-01", "2024-06-23"),
        ({"as_of": "2024-06-19", "end": "2024-06-18"}, "2024-06-17", "2024-06-18"),
    ],
)
def test_reporting_period(arguments, start, end):
    assert tuple(map(str, dates.reporting_period(**arguments))) == (start, end)


def test_reporting_period_defaults_to_current_week():
    start, end = dates.reporting_period()
    assert start.weekday() == 0 and start <= date.today() <= end


def test_address_key_delimits_components(spark):
    rows = [
        ("nl", "1234 ab", "1", "2"),
        ("NL", "1234AB", "12", None),
        ("NL", " ", "12", None),
    ]
    keys_df = spark.createDataFrame(
        rows, "a string, b string, c string, d string"
    ).select(text.address_key(*"abcd"))
    assert [key for (key,) in keys_df.collect()] == [
        "NL 1234AB 1 2",
        "NL 1234AB 12 ",
        None,
    ]


def test_json_validation_matches_strict_parser(spark):
    # Fuzz the validators by truncating, splicing and randomly mutating valid JSON bodies.
    rng = random.Random(3)
    valid_bodies = [
        '{"a":{"b":"x\\"y"},"c":[1,{"d":null}],"n":-2}',
        '[{"a":1},"x",null,[2]]',
        '{"a":7,"n":"x"}',
        " {} ",
    ]
    bodies = {body[:end] for body in valid_bodies for end in range(len(body) + 1)}
    bodies |= {body[start:] for body in valid_bodies for start in range(len(body))}
    bodies |= {
        f"{left},{right}{suffix}"
        for left in valid_bodies
        for right in valid_bodies
        for suffix in ("]", "] junk", "]}", '],"values":[1')
    }
    bodies |= {
        left[:pos] + right[pos // 2 :]
        for left in valid_bodies
        for right in valid_bodies
        for pos in range(len(left))
    }
    for _ in range(3000):
        body = rng.choice(valid_bodies)
        pos = rng.randrange(len(body) + 1)
        bodies.add(
            body[:pos]
            + rng.choice([*"{}[],:\"' \t0x", "", "NaN", body])
            + body[pos + rng.randrange(2) :]
        )

    def get_expected_results(body):
        try:
            value = json.loads(body, parse_constant=int)
        except ValueError:
            return False, False, False, None, None
        is_non_empty_object = isinstance(value, dict) and bool(value)
        array_size = len(value) if isinstance(value, list) else None
        return True, is_non_empty_object, is_non_empty_object, array_size, array_size

    body = col("body")
    result_df = spark.createDataFrame(
        [(json_text,) for json_text in bodies], "body string"
    ).select(
        body,
        strict_json.is_valid_json(body),
        strict_json.is_non_empty_object(body),
        strict_json.parse_non_empty_object(
            body, "a: struct<b: string>, n: bigint"
        ).isNotNull(),
        F.array_size(strict_json.array_elements(body)),
        F.array_size(strict_json.extract_array_field(body, "a")),
    )
    assert [
        row
        for row in map(tuple, result_df.collect())
        if row[1:] != get_expected_results(row[0])
    ] == []


def test_type_mismatch_nulls_only_the_affected_value(spark):
    assert_function_results(
        spark,
        lambda body: strict_json.parse_non_empty_object(
            body, "a: array<struct<b: string>>, n: bigint"
        ),
        "string",
        [
            ('{"a":{},"n":2}', (None, 2)),
            ('{"n":"x","a":[{"b":"y"}]}', ([("y",)], None)),
            ('{"a":[{"b":"x"},5,{"b":"y"}],"n":-2.0}', ([("x",), None, ("y",)], -2)),
            ('{"other":1}', (None, None)),
        ],
    )


def test_bigint_fields_accept_only_integral_numbers(spark):
    expected_by_literal = {
        "-2.7": None,
        "true": None,
        '"3"': None,
        "[3]": None,
        "1e30": None,
        "-2.0": -2,
        "3": 3,
    }
    cases = [
        (f'{{"a":[{{"n":{literal},"b":"x"}}]}}', ([(expected, "x")],))
        for literal, expected in expected_by_literal.items()
    ]
    assert_function_results(
        spark,
        lambda body: strict_json.parse_non_empty_object(
            body, "a: array<struct<n: bigint, b: string>>"
        ),
        "string",
        cases,
    )


def test_array_elements_preserve_json_type(spark):
    assert_function_results(
        spark,
        strict_json.array_elements,
        "string",
        [
            (
                '["abc", "", 1, {"a":"x"}, ["y"], null]',
                ['"abc"', '""', "1", '{"a":"x"}', '["y"]', None],
            ),
            (r'["{\"Id\": 7}"]', [r'"{\"Id\": 7}"']),
            (r'["\u007b}"]', ['"{}"']),
        ],
    )
    assert_function_results(
        spark,
        lambda body: strict_json.extract_array_field(body, "a"),
        "string",
        [
            ('[{"a":"x"},{},null,{"a":7}]', ["x", None, None, "7"]),
            (r'[5,"{\"a\":\"y\"}",[{"a":"z"}],{"a":"x"}]', [None, None, None, "x"]),
        ],
    )
