"""Edge-case tests for column functions. All malformed inputs are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from beaconlake.functions import clock, csv_text, geo, json_values, quality
from beaconlake.functions.numbers import percentage, rounded_ratio
from tests.support import tuples


@pytest.fixture
def evaluate(strained):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def run(function, texts) -> dict:
        df = strained.createDataFrame([(text,) for text in texts], "text string")
        return dict(tuples(df.select("text", function(F.col("text")).alias("result"))))

    return run


def evaluate_columns(spark, *columns) -> tuple:
    return tuples(
        spark.range(1).select(
            *(column.alias(str(index)) for index, column in enumerate(columns))
        )
    )[0]


def test_iso_timestamps_are_parsed_strictly_and_converted_to_utc(evaluate):
    expected = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00.000001Z": datetime(2026, 3, 8, 2, 30, 0, 1),
        "2026-03-08T02:30:00.5+05:30": datetime(2026, 3, 7, 21, 0, 0, 500_000),
        "2026-03-08T23:45:00-00:30": datetime(2026, 3, 9, 0, 15),
    }
    invalid = [
        "2026-03-08",
        "2026-03-08 02:30:00",
        "2026-02-29T00:00:00",
        "2026-03-08T02:30:60",
        "2026-03-08T02:30:00\n",
    ]
    invalid += [
        "2026-03-08T02:30:00.1234567",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31T23:59:59-01:00",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(clock.from_iso, expected) == expected


def test_epoch_conversions_round_down_before_1970(strained):
    timestamp = clock.at(datetime(1969, 12, 31, 23, 59, 58, 999_500))
    epoch_values = (
        clock.epoch_seconds(timestamp),
        clock.epoch_millis(timestamp),
        clock.epoch_micros(timestamp),
    )
    assert evaluate_columns(strained, *epoch_values) == (-2, -1_001, -1_000_500)
    assert evaluate_columns(strained, clock.floor_to(timestamp, clock.HOUR)) == (
        datetime(1969, 12, 31, 23),
    )


def test_literals_use_utc_and_support_min_date(strained):
    tz_aware = datetime(2026, 1, 1, 5, tzinfo=timezone(timedelta(hours=5)))
    assert evaluate_columns(
        strained, clock.at(tz_aware), clock.date_literal(date.min)
    ) == (datetime(2026, 1, 1), date.min)


def test_out_of_range_epoch_millis_return_null(evaluate):
    expected = {
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999_000),
        "-62135596800000": datetime.min,
    }
    expected |= dict.fromkeys(["253402300800000", "-62135596800001", str(2**63 - 1)])
    assert (
        evaluate(lambda text: clock.from_epoch_millis(text.cast("bigint")), expected)
        == expected
    )


def test_parse_object_requires_single_valid_json_object(evaluate):
    valid = ["{}", ' {"a": [1, {"a": 2}]}\r\n', '{"a":1,"A":2}']
    invalid = [
        "{},{}",
        "{},1] x",
        '{"a":{"b":1,"b":1}}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        evaluate(lambda text: json_values.parse_object(text).isNotNull(), expected)
        == expected
    )


def test_to_long_rounds_half_away_from_zero(evaluate):
    expected = {
        "7": 7,
        "2.5": 3,
        "-2.5": -3,
        "2.4999": 2,
        "1.7e3": 1700,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        [str(2**63), "1e99999999", "+1", "01", " 1", "1.", "true", "0x10", ""]
    )
    assert evaluate(json_values.to_long, expected) == expected


def test_to_double_accepts_only_finite_json_numbers(evaluate):
    expected = {"-1.5": -1.5, "1E2": 100.0} | dict.fromkeys(
        ["1e999", "NaN", "Infinity", "1d", ".5", "1,5"]
    )
    assert evaluate(json_values.to_double, expected) == expected


def test_binary_decimals_are_signed_and_at_most_eight_bytes(evaluate):
    expected = {
        "ZA==": 1.0,
        "/w==": -0.01,
        "AP8=": 2.55,
        "gAAAAAAAAAA=": -(2**63) / 100,
    }
    expected |= dict.fromkeys(["", "ZA", "AAAAAAAAAAAB", "!!!!"])
    assert (
        evaluate(
            lambda text: json_values.decode_binary_decimal(F.lit(2), text), expected
        )
        == expected
    )


def test_ratios_round_without_floating_point_error(spark):
    # As doubles, 1.005 and 0.145 fall just below the midpoint and would round down.
    ratios = [
        rounded_ratio(F.lit(numerator), F.lit(denominator), 2)
        for numerator, denominator in [(201, 200), (-29, 200), (1, 3), (1, 0)]
    ]
    assert evaluate_columns(spark, *ratios, percentage(F.lit(1), F.lit(16), 1)) == (
        1.01,
        -0.15,
        0.33,
        None,
        6.3,
    )


def test_status_labels_round_trip_and_default_to_unknown(evaluate):
    labels = {
        "on_time": "🟢 On-time",
        "delayed": "🟡 Delayed",
        "invalid_location": "🔴 Invalid",
    }
    assert evaluate(
        quality.status_label, [*labels, "other", None]
    ) == labels | dict.fromkeys(["other", None], "⚪ Unknown")
    inverse = {label: name for name, label in labels.items()} | {"⚪ Unknown": None}
    assert evaluate(quality.severity_of_label, inverse) == inverse


def test_csv_numbers_avoid_scientific_notation(evaluate):
    expected = {
        "1.25e-5": "0.0000125",
        "-3e7": "-30000000.0",
        "47.25": "47.25",
        None: None,
    }
    assert (
        evaluate(
            lambda text: csv_text.format_field(text.cast("double"), "double", "T"),
            expected,
        )
        == expected
    )


def test_distance_handles_antimeridian_antipodes_and_pole(spark):
    def angular_distance(*degrees):
        start, end = (
            geo.position(F.lit(degrees[index]), F.lit(degrees[index + 1]))
            for index in (0, 2)
        )
        return geo.distance_m(start, end) / geo.METRES_PER_DEGREE

    distances = evaluate_columns(
        spark,
        angular_distance(0, 179.5, 0, -179.5),
        angular_distance(8, 30, -8, -150),
        angular_distance(90, 0, 90, 77),
    )
    assert distances == pytest.approx((1, 180, 0), abs=1e-5)
