from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cohortwise.functions import numbers, periods, text, times
from cohortwise.functions.csv import split_record, to_safe_csv_record, unquoted
from cohortwise.functions.json import canonical_json, is_json_object
from tests.rows import collect_multiset, collect_by_key, create_df


def apply_column_function(spark, function, inputs, data_type="string") -> dict:
    df = create_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return collect_by_key(
        df.withColumn("result", function(F.col("value"))), "value", "result"
    )


def test_is_json_object_requires_single_complete_object_with_unique_keys(spark):
    # The malformed inputs are synthetic.
    valid = [
        '{"a":1}',
        ' \t{"a":{"a":1}}\r',
        "{}",
        '{"a":1,"A":2}',
        '{"a":[{"b":1},{"b":2}]}',
    ]
    invalid = [
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":01}',
    ]
    trailing_content = ['{"a":1} x', "{}{}", "{},{}", "{},0]", "{}]"]
    duplicate_keys = ['{"a":1,"a":1}', '{"a":1,"\\u0061":2}', '{"x":[{"a":1,"a":2}]}']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        invalid + trailing_content + duplicate_keys, False
    )
    assert apply_column_function(spark, is_json_object, expected) == expected


def test_json_validation_is_independent_of_input_size(spark):
    # The oversized and malformed inputs are synthetic.
    oversized_fields = {
        "key": f'"{"k" * 60_000}a": 1, "{"k" * 60_000}b": 2',
        "arrays": f'"x": {"[" * 1_200}{"]" * 1_200}',
        "objects": '"x": ' + '{"x": ' * 1_200 + "1" + "}" * 1_200,
        "number": f'"x": {"9" * 1_500}',
    }
    suffixes = {
        ', "a": "}\\"{", "b": [{"a": 1}, {"a": 2}]}': True,
        ', "a": 1, "\\u0061": 2}': False,
        ', "a": [{"b": {}, "b": 2}]}': False,
        ", 'a': 1}": False,
        ', "a": NaN}': False,
        ', "a": "\t"}': False,
        '}, "more": {}': False,
        "} x": False,
        "": False,
    }
    cases = [
        (name + suffix, "{" + prefix + suffix)
        for name, prefix in oversized_fields.items()
        for suffix in suffixes
    ]
    actual = collect_by_key(
        create_df(spark, cases, "name string, text string").withColumn(
            "ok", is_json_object("text")
        ),
        "name",
        "ok",
    )
    assert actual == {
        name + suffix: is_valid
        for name in oversized_fields
        for suffix, is_valid in suffixes.items()
    }


def test_canonical_json_ignores_order_spacing_and_escapes_but_not_nulls(spark):
    inputs = [
        '{"p":{"b":"é","a":1}}',
        '{"p": {"a": 1, "b": "\\u00e9"}}',
        '{"p":{"a":1,"b":"é","c":null}}',
        "{}",
    ]
    original, equivalent, with_null, missing = map(
        apply_column_function(
            spark, lambda value: canonical_json(value, "p"), inputs
        ).get,
        inputs,
    )
    assert original == equivalent != with_null
    assert missing is None


def test_parse_instant_requires_valid_datetime_and_defaults_to_utc(spark):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    noon_variants = [
        "12:00:00Z",
        "12:00:00",
        "12:00",
        "12:00Z",
        "13:00:00.000+01:00",
        "06:30-0530",
        "14:00:00+02",
    ]
    invalid = [
        "2023-02-29T12:00:00Z",
        "2024-02-29T25:00:00Z",
        "2024-02-29T12:00:00+25:00",
        "2024-02-29",
        "now",
        None,
    ]
    expected = {f"2024-02-29T{time}": noon for time in noon_variants} | dict.fromkeys(
        invalid
    )
    expected |= {
        "20240229T120000Z": noon,
        "20240229T1300+01": noon,
        "20240229T12:00": None,
        "2024-02-29T12:00:": None,
    }
    expected |= dict.fromkeys(
        ["2024-02-29T12:00:00,5Z", "20240229T120000.5"],
        noon.replace(microsecond=500_000),
    )
    assert apply_column_function(spark, times.parse_instant, expected) == expected


def test_date_hour_and_month_use_utc(spark):
    month_end = datetime(2025, 1, 31, 23, 59, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    timestamps = [month_end, before_epoch]
    assert apply_column_function(spark, times.utc_date, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }
    assert apply_column_function(spark, times.utc_hour, timestamps, "timestamp") == {
        ts: ts.replace(minute=0) for ts in timestamps
    }
    assert apply_column_function(spark, times.utc_month, [month_end], "timestamp") == {
        month_end: date(2025, 1, 1)
    }


def test_integer_parsing_is_strict(spark):
    expected = {"7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), "1.5", " 1", "1\n", ""]
    )
    assert (
        apply_column_function(spark, numbers.parse_whole_number, expected) == expected
    )


def test_rates_round_half_up_exactly(spark):
    pairs = [
        (count, total)
        for total in (*range(60), 160, 800, 20_000)
        for count in range(min(total, 200) + 1)
    ]
    rates = create_df(spark, pairs, "part long, whole long").withColumn(
        "rate", numbers.rate("part", "whole")
    )
    for count, total, rate in collect_multiset(rates):
        assert rate == (
            float((Decimal(count) / total).quantize(Decimal("0.0001"), ROUND_HALF_UP))
            if total
            else None
        )


def test_share_changes_round_half_away_from_zero_and_handle_large_counts(spark):
    rows = [
        (1, 32, 0, 5),
        (0, 5, 1, 32),
        (3 * 10**14, 9 * 10**14, 10**14, 8 * 10**14),
        (1, 0, 1, 2),
        (None, 2, 1, 2),
    ]
    shares = create_df(spark, rows, "a long, n long, b long, m long")
    changes = collect_multiset(
        shares.withColumn("change", numbers.share_change_points("a", "n", "b", "m"))
    )
    assert {row[:4]: row[4] for row in changes} == dict(
        zip(rows, [3.13, -3.13, 20.83, None, None], strict=True)
    )


def test_periods_sort_by_year_and_season(spark):
    expected_order = [
        "999_autumn",
        "2024_winter",
        "2024_Spring",
        "2024_spring",
        "2024_autumn",
        "2024",
        "x_autumn",
        "pilot",
    ]
    df = create_df(
        spark, [(period,) for period in sorted(expected_order)], "survey_period string"
    )
    assert [
        row.survey_period for row in df.orderBy(periods.period_sort_key()).collect()
    ] == expected_order
    labels = {
        "2025_summer": "Summer 2025",
        "2024_SUMMER_b": "SUMMER 2024",
        "pilot": None,
    }
    assert apply_column_function(spark, periods.period_label, labels) == labels


def test_name_and_label_normalization(spark):
    names = {
        " Café / crèche ": "cafe_cre_che",
        "ﬁrst ８": "first_8",
        "½ day": "1_2_day",
        "??": "",
        None: None,
    }
    assert apply_column_function(spark, text.snake_case, names) == names
    assert apply_column_function(spark, text.display_label, ["uses_PE_kit"]) == {
        "uses_PE_kit": "Uses PE Kit"
    }
    assert apply_column_function(spark, text.trimmed, ["\t a b\u00a0\r\n"]) == {
        "\t a b\u00a0\r\n": "a b"
    }


def test_split_record_parses_stdlib_csv_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a, "\r\né', k=rng.randrange(4))) for _ in range(6)]
        for _ in range(200)
    ]
    records.append(['say "x", ' * 30_000, ""])

    def serialize_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    df = create_df(
        spark, enumerate(map(serialize_record, records)), "n int, record string"
    ).orderBy("n")
    assert [
        row[0]
        for row in df.select(
            F.transform(split_record(F.col("record")), unquoted)
        ).collect()
    ] == records


def test_safe_csv_record_uses_plain_decimals_and_escapes_formulas(spark):
    rows = [
        ("=1+1", 0.0005, True),
        ('@"a",b', -12.5, None),
        ("x\ny", -0.0, False),
        (None, 100.0, None),
    ]
    df = create_df(spark, rows, "label string, figure double, flag boolean")
    records = {
        record
        for (record,) in collect_multiset(
            df.select(to_safe_csv_record(df.schema).alias("record"))
        )
    }
    assert records == {
        "'=1+1,0.0005,true",
        '"\'@""a"",b",\'-12.5,',
        '"x\ny",0,false',
        ",100,",
    }
