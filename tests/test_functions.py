"""Test the column expressions on synthetic edge cases for each input format."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit

from marketfeed.functions import documents, markets, numbers, times
from tests.support import assert_tables_equal, at


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"given {input_type}"
    )
    assert_tables_equal(
        input_df.select("given", column_fn(col("given"))), list(cases.items())
    )


def test_parse_number(spark):
    valid = {
        "1.5": 1.5,
        " 1.5 ": 1.5,
        "1.": 1.0,
        "+.5": 0.5,
        "-2": -2.0,
        "1e-05": 1e-05,
        "1E3": 1e3,
        "007": 7.0,
    }
    non_finite = {
        "nan": math.nan,
        "-NAN": math.nan,
        "inf": math.inf,
        "-Infinity": -math.inf,
        "1e999": math.inf,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "1.2.3",
        "None",
        "1_000",
        "1.5d",
        "1,250.75",
        "0x1p3",
        "1e",
        "1.5\n",
        "\t1",
        "١",
    ]
    assert_maps(
        spark, numbers.parse_number, valid | non_finite | dict.fromkeys(invalid)
    )


def test_event_time(spark):
    valid = {
        "1772582401250": at(1.25),
        "1772582401": at(1),
        "2026-03-04T00:00:01": at(1),
        "2026-03-04T00:00:01Z": at(1),
        "2026-03-04T00:00:01.5": at(1.5),
        "2026-03-04T00:00:01.000007Z": at(1.000007),
    }
    invalid = [
        None,
        "",
        "17725824012500",
        " 1772582401",
        "1772582401\n",
        "2026-03-04",
        "2026-02-30T00:00:00",
    ]
    invalid += [
        f"2026-03-04{suffix}"
        for suffix in (" 00:00:01", "T24:00:00", "T00:00:01+02:00", "T00:00:01.1234567")
    ]
    assert_maps(spark, times.event_time, valid | dict.fromkeys(invalid))


def test_model_time_keeps_fractional_seconds_only_for_epoch_timestamps(spark):
    cases = {"1772582401250": at(1.25), "2026-03-04T00:00:01.999Z": at(1)}
    assert_maps(spark, times.model_time, cases | {"2026-03-04T00:00:01Z": at(1)})
    assert_maps(spark, times.live_model_time, cases | {"2026-03-04T00:00:01Z": None})


def test_stored_time_reformats_only_epoch_milliseconds(spark):
    unchanged = {
        text: text
        for text in (None, "", "n/a", "1772582401", "2026-03-04T00:00:01.250Z")
    }
    assert_maps(
        spark,
        times.stored_time,
        unchanged | {"1772582399999": "2026-03-03T23:59:59.000"},
    )


def test_days_and_intervals_floor_pre_epoch_timestamps(spark):
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
    before_epoch = epoch - datetime.timedelta(microseconds=1)
    hour = datetime.timedelta(hours=1)
    assert_maps(
        spark,
        times.utc_day,
        {epoch: epoch.date(), before_epoch: before_epoch.date()},
        "timestamp",
    )
    hour_starts = {epoch: epoch, before_epoch: epoch - hour}
    assert_maps(
        spark,
        lambda time: times.interval_start(time, times.HOUR),
        hour_starts,
        "timestamp",
    )


def test_notional_value_rounds_half_away_from_zero(spark):
    cases = {
        2.675: 2.68,
        -2.675: -2.68,
        0.004: 0.0,
        math.inf: math.inf,
        math.nan: math.nan,
        None: None,
    }
    assert_maps(
        spark, lambda price: markets.notional_value(price, lit(1.0)), cases, "double"
    )


def test_side_normalization_and_sign(spark):
    assert_maps(
        spark,
        markets.normalized_side,
        {" Buy ": "buy", "SELL": "sell", "buy\t": None, "": None, None: None},
    )
    assert_maps(
        spark, markets.side_sign, {"buy": 1.0, "sell": -1.0, "BUY": 0.0, None: 0.0}
    )


def test_partition_key_splits_on_last_separator(spark):
    assert_maps(spark, markets.key_symbol, {"A#B#day": "A#B", "#": "", "Ö😀#": "Ö😀"})
    assert_maps(spark, markets.key_date, {"A#B#day": "day", "#": "", "Ö😀#": ""})


def test_parse_document_requires_single_complete_json_value(spark):
    valid = ["{}", " [1] ", "null", '"a"', '{"a": NaN}']
    malformed = [
        None,
        "",
        "pong",
        '{"a": 1',
        "{} {}",
        "{}x",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a': 1}",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert_maps(spark, lambda text: documents.parse_document(text).isNotNull(), cases)


@pytest.mark.parametrize(
    "accessor, readings",
    [
        (documents.string_at, {'"1.5"': "1.5"}),
        (
            documents.number_at,
            {
                "7": 7.0,
                "7.0": 7.0,
                "NaN": math.nan,
                "12345678901234567890": 1.2345678901234567e19,
            },
        ),
        (
            documents.amount_at,
            {
                '"1.5"': 1.5,
                "7": 7.0,
                "7.0": 7.0,
                "NaN": math.nan,
                "12345678901234567890": 1.2345678901234567e19,
            },
        ),
    ],
)
def test_accessors_return_null_on_type_mismatch(spark, accessor, readings):
    values = [
        '"1.5"',
        "7",
        "7.0",
        "NaN",
        "12345678901234567890",
        "null",
        "true",
        "[1]",
        "{}",
    ]
    cases = {f'{{"K": "9", "k": {value}}}': readings.get(value) for value in values} | {
        '{"K": "9"}': None
    }
    assert_maps(
        spark, lambda text: accessor(documents.parse_document(text), "k"), cases
    )


def test_identifier_accepts_strings_and_arbitrary_precision_integers(spark):
    expected_ids = {
        str(number): str(number)
        for number in (7, 12345678901234567890, 2**128 - 1, -(10**1200))
    }
    expected_ids |= {'"1.5"': "1.5", "-0": "0"}
    expected_ids |= dict.fromkeys(
        ["7.0", "7e0", f"{10**40}.5", "NaN", "null", "true", "[1]", "{}"]
    )
    cases = {
        f'{{"K": "9", "n": NaN, "k": {value} }}': expected
        for value, expected in expected_ids.items()
    }
    cases |= {'{"K": "9"}': None, '[{"k": 1}]': None, '{"k":7}': "7"}
    assert_maps(
        spark,
        lambda text: documents.identifier_at(documents.parse_document(text), text, "k"),
        cases,
    )


def test_parse_document_rejects_payloads_that_close_wrapper_array(spark):
    # Synthetic injection payloads that try to close the parser's wrapper array early.
    cases = {
        '{"k": 1}': True,
        '{"k": 1},"end of document"] junk': False,
        '{"k": 1}] junk': False,
    }
    assert_maps(spark, lambda text: documents.parse_document(text).isNotNull(), cases)
