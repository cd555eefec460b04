import json
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from gridflow.functions.documents import parse_object
from gridflow.functions.numbers import parse_decimal, plain_decimal, three_decimals
from gridflow.functions.text import decode_utf8, html_text
from gridflow.functions.times import calendar_day, floor_time, iso_text, parse_instant
from gridflow.market import MARKET_TIME, SLOT
from gridflow.schemas import CATALOGUE_BODY
from tests.support import NAN, at, evaluate_column_function

UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
instants = st.datetimes(
    datetime(1600, 1, 1), datetime(9000, 1, 1), timezones=st.just(timezone.utc)
)


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    texts = ["2026-05-09T00:05:00+10:00", "2026-05-08 14:05:00Z"]
    texts += ["2026-05-08T14:05:00.000", "2026-05-08T10:35:00-03:30"]
    assert (
        evaluate_column_function(spark, parse_instant, texts, pa.string())
        == [at(5)] * 4
    )


def test_partial_and_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "now",
        "2026-05-09",
        "2026-05-09T00:05",
        "2026-02-29T00:00:00",
        "2026-05-09T24:00:00",
    ]
    texts += ["2026-05-09T00:05:00\n", "2026-05-09T00:05:00.1234567"]
    texts += ["2026-05-09T00:05:00+25:00", "0000-01-01 00:00:00"]
    assert evaluate_column_function(spark, parse_instant, texts, pa.string()) == [
        None
    ] * len(texts)


@given(st.lists(instants, min_size=20))
@example(
    [
        datetime(2026, 3, 8, 2, 30, tzinfo=MARKET_TIME),
        at(0) + timedelta(milliseconds=250),
    ]
)
def test_iso_text_matches_python_isoformat_and_round_trips(spark, timestamps):
    expected = [
        timestamp.astimezone(MARKET_TIME).isoformat() for timestamp in timestamps
    ]
    assert (
        evaluate_column_function(spark, iso_text, timestamps, UTC_TIMESTAMP_TYPE)
        == expected
    )
    assert (
        evaluate_column_function(spark, parse_instant, expected, pa.string())
        == timestamps
    )


def test_min_and_max_timestamps_round_trip(spark):
    texts = [
        "9999-12-31T23:59:59Z",
        "9999-12-31T23:59:59.999999-18:00",
        "9999-12-31T23:59:59.999999+10:00",
    ]
    texts += [
        "0001-01-01T00:00:00+10:00",
        "0001-01-01T00:00:00+10:01",
        "0001-01-01T00:00:00+18:00",
    ]

    def round_trips(text):
        return parse_instant(iso_text(parse_instant(text))) == parse_instant(text)

    assert evaluate_column_function(spark, round_trips, texts, pa.string()) == [
        True
    ] * len(texts)


def test_time_buckets_round_down_before_and_after_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
    slot_starts = evaluate_column_function(
        spark,
        lambda column: floor_time(column, SLOT),
        [before_epoch, at(5)],
        UTC_TIMESTAMP_TYPE,
    )
    assert slot_starts == [datetime(1969, 12, 31, 23, 55, tzinfo=timezone.utc), at(5)]
    market_days = evaluate_column_function(
        spark,
        lambda column: calendar_day(column, MARKET_TIME),
        [at(-0.001), at(0)],
        UTC_TIMESTAMP_TYPE,
    )
    assert market_days == [date(2026, 5, 8), date(2026, 5, 9)]


def test_parse_decimal_accepts_only_decimal_strings(spark):
    texts = [
        "1",
        "-.5",
        "+2.",
        "3E-1",
        "1d",
        "0x10",
        "inf",
        "NaN",
        " 1",
        "1\n",
        "",
        ".",
        None,
    ]
    assert (
        evaluate_column_function(spark, parse_decimal, texts, pa.string())
        == [1.0, -0.5, 2.0, 0.3] + [None] * 9
    )


@given(
    st.lists(
        st.floats(-9e18, 9e18) | st.floats(allow_nan=False, allow_infinity=False),
        min_size=50,
    )
)
@example(
    [
        2.0**63,
        -(2.0**63) + 1024,
        2.0**64 - 2048,
        1e23,
        -1.7976931348623157e308,
        2.0**1023,
    ]
)
@example([0.0625, 0.1875, 0.0005, -0.0001, -0.0, 0.9995, 0.99951, 1234.5, 1e15 + 0.125])
@example([number / 10_000 for number in range(5, 30_000, 10)])
def test_three_decimals_rounds_exact_binary_value(spark, numbers):
    assert evaluate_column_function(spark, three_decimals, numbers, pa.float64()) == [
        f"{number:.3f}" for number in numbers
    ]


def test_three_decimals_returns_null_for_non_finite_values(spark):
    assert (
        evaluate_column_function(
            spark, three_decimals, [None, NAN, math.inf, -math.inf], pa.float64()
        )
        == [None] * 4
    )


@given(st.lists(st.floats(-1e22, 1e22, allow_subnormal=False), min_size=50))
@example([151.0, -33.5, 0.0, 0.0001, -1.25e-7, 1e7, 12345678.5, 2e23, 2.0**-44])
def test_plain_decimal_returns_shortest_representation_without_exponent(spark, numbers):
    fixed_point_texts = [format(Decimal(repr(number)), "f") for number in numbers]
    expected = [text if "." in text else f"{text}.0" for text in fixed_point_texts]
    assert (
        evaluate_column_function(spark, plain_decimal, numbers, pa.float64())
        == expected
    )


def test_parse_object_requires_exactly_one_json_object(spark):
    valid_doc = '{"data": []}'
    # Intentionally malformed test documents.
    invalid_docs = [
        None,
        "",
        "null",
        "[]",
        f"[{valid_doc}]",
        valid_doc[:-1],
        valid_doc + valid_doc,
        f"{valid_doc},{valid_doc}",
        valid_doc + "]}",
        "{'data': []}",
    ]
    parsed = evaluate_column_function(
        spark,
        lambda text: parse_object(text, CATALOGUE_BODY),
        [f" {valid_doc}\n", *invalid_docs],
        pa.string(),
    )
    assert parsed == [{"data": []}] + [None] * len(invalid_docs)


def test_nested_schema_mismatch_preserves_sibling_values(spark):
    entries = [
        {"location": [1, {"lat": 2}], "code": "A"},
        5,
        {"code": "B", "location": {"lat": 1.5}},
    ]
    text = json.dumps({"data": entries})
    (parsed,) = evaluate_column_function(
        spark, lambda column: parse_object(column, CATALOGUE_BODY), [text], pa.string()
    )
    assert parsed["data"] == [
        {"code": "A", "name": None, "location": None},
        None,
        {"code": "B", "name": None, "location": {"lat": 1.5, "lng": None}},
    ]


def test_parses_unquoted_nan_in_large_document(spark):
    text = json.dumps(
        {
            "notes": ['"NaN", -I\\' * 10_000, *[-1, "x"] * 50_000],
            "data": [{"location": {"lat": NAN}}],
        }
    )
    (parsed,) = evaluate_column_function(
        spark, lambda column: parse_object(column, CATALOGUE_BODY), [text], pa.string()
    )
    assert math.isnan(parsed["data"][0]["location"]["lat"])


def test_utf8_decoding_and_html_escaping(spark):
    # The invalid byte sequences are synthetic test data.
    payloads = ["é".encode(), b"", b"\xff", b"\xc0\x80", b"\xed\xa0\x80", b"\xe2\x82"]
    assert evaluate_column_function(spark, decode_utf8, payloads, pa.binary()) == [
        "é",
        "",
        None,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(
        spark, html_text, ["A & <B>", None], pa.string()
    ) == ["A &amp; &lt;B&gt;", ""]
