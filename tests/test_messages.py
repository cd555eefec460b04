import json
import math
from collections import Counter
from datetime import datetime, timezone

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gridflow.operators import cleaning, messages
from gridflow.schemas import LOG, MESSAGE_KEYS, STATUS_COLUMNS
from gridflow.sources.feed import as_deliveries
from tests.support import (
    NAN,
    at,
    collect_multiset,
    make_delivery_df,
    collect_dicts,
    log_row,
    payload,
    make_raw_df,
    reading,
    values,
)

numbers = st.floats(allow_nan=False)
times = st.datetimes(
    datetime(1900, 1, 1), datetime(2200, 1, 1), timezones=st.just(timezone.utc)
)


def test_decode_reports_first_matching_rejection_reason(spark):
    # Synthetic, deliberately corrupted payloads.
    cases = [
        (b"\xff{", "bad_utf8"),
        (payload()[:-1], "bad_json"),
        (payload() + b" ok", "bad_json"),
        (payload().replace(b"Alpha", b"Al\npha"), "bad_json"),
        (b'{"a":' * 100_000, "bad_json"),
        (b"\x00" * 8, "bad_json"),
        (b'{"lat": null, "lat": 1}', "missing_key"),
        (payload(without="facility_name", power_mw=None), "missing_key"),
        (payload(without="unit_code", Unit_Code="A1"), "missing_key"),
        (payload(power_mw="", timestamp="soon"), "bad_number"),
        (payload(lat={"value": 1}), "bad_number"),
        (payload(lon=[1]), "bad_number"),
        (payload(timestamp=""), "bad_time"),
        (payload(facility_name=None, timestamp=None, power_mw=NAN), None),
        (payload(emissions_t=-math.inf, lat="-1e1", remark={"lat": None}), None),
    ]
    decoded_df = messages.decode(
        make_delivery_df(spark, [content for content, _ in cases])
    )
    assert values(decoded_df, "reason") == [reason for _, reason in cases]
    assert values(messages.rejected(decoded_df), "payload") == [
        content for content, reason in cases if reason
    ]


def test_accepted_message_is_converted_to_log_row(spark):
    accepted_df = messages.accepted(
        messages.decode(
            make_delivery_df(spark, [payload(5, facility_code=" A", power_mw="1.5")])
        )
    )
    assert accepted_df.columns == LOG.names
    assert collect_dicts(accepted_df) == [
        log_row(5, 0, facility_code=" A", power_mw=1.5)
    ]


def test_payload_is_single_line_json_with_ordered_keys(spark):
    row = reading(0.125, facility_name='two\nlines "q" \\ é', emissions_t=1e-7)
    (text,) = values(
        messages.encode(messages.filter_publishable(make_raw_df(spark, [row]))),
        "payload",
    )
    assert (
        "\n" not in text
        and tuple(json.loads(text)) == MESSAGE_KEYS
        and json.loads(text) == row
    )


@given(st.lists(st.tuples(st.text(), times, numbers), min_size=30))
@example([("NaN", at(0), math.inf), ("", at(0), 5e-324), ("\x00 ", at(0), 2e23)])
def test_encode_decode_round_trip(spark, cases):
    rows = [
        reading(facility_name=name, timestamp=time.isoformat(), power_mw=power)
        for name, time, power in cases
    ]
    readings_df = cleaning.with_event_time(make_raw_df(spark, rows))
    deliveries_df = as_deliveries(
        messages.encode(readings_df).select(col("payload").alias("value"))
    )
    expected_df = readings_df.withColumnsRenamed(
        {"lat": "latitude", "lon": "longitude"}
    )
    assert collect_multiset(
        messages.accepted(messages.decode(deliveries_df)), *STATUS_COLUMNS
    ) == collect_multiset(expected_df, *STATUS_COLUMNS)


def test_numeric_validation_is_independent_of_other_fields(spark):
    accepted = {
        "NaN": "NaN",
        "-Infinity": -math.inf,
        '"Infinity"': math.inf,
        "1e999": math.inf,
        '" 2.5"': 2.5,
    }
    rejected = dict.fromkeys(
        ["+INF", "-INF", "+Infinity", "INF", "-NaN", "NaNa"], "bad_json"
    )
    rejected |= dict.fromkeys(
        ['"+INF"', '"+Infinity"', r'"\"NaN\""', r'"\"Infinity\""', '"1d"'], "bad_number"
    )
    for lat in (1.5, "1.5"):
        template = payload(power_mw="?", lat=lat, facility_name='"x": NaN, \\')
        payloads = [
            template.replace(b'"?"', literal.encode())
            for literal in (*accepted, *rejected)
        ]
        decoded_df = messages.decode(make_delivery_df(spark, payloads))
        assert values(decoded_df, "reason") == [None] * len(accepted) + list(
            rejected.values()
        )
        accepted_rows = collect_multiset(
            messages.accepted(decoded_df), "power_mw", "facility_name"
        )
        assert accepted_rows == Counter(
            (power, '"x": NaN, \\') for power in accepted.values()
        )


def test_infinity_is_encoded_as_json_number(spark):
    row = reading(
        power_mw=math.inf,
        lon=-math.inf,
        facility_name='"lat":"Infinity"',
        unit_code="Infinity",
    )
    (text,) = values(
        messages.encode(cleaning.with_event_time(make_raw_df(spark, [row]))), "payload"
    )
    assert json.loads(text, parse_constant=str) == row
