"""Seven small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import math

from tests.support import (
    CSV_HEADER,
    NAN,
    at,
    catalogue_response,
    delivery_rows,
    entry,
    to_iso_timestamp,
    log_row,
    metric_body,
    metric_response,
    payload,
    period_response,
    reading,
    series,
)

# Offset from the start of the test week to the first UTC midnight.
MIDNIGHT_OFFSET_MINUTES = 600
MINUTES_PER_DAY = 1440

EDGE_CASE_NAMES = [
    "",
    " ",
    "NA",
    'Q "x", y\\',
    "two\nlines",
    "cr\r\nlf",
    "<b>&",
    "ﬁn",
    "\U0001f50b",
    "\tTab",
    "#1",
]

RAW_READINGS = [
    *[reading(0)] * 3,
    reading(0, timestamp="2026-05-08T14:00:00Z"),
    reading(0, timestamp="2026-05-08 14:00:00"),
    reading(0, facility_code=" A ", power_mw=11.0, emissions_t=0.5),
    reading(0, power_mw=11.0, emissions_t=0.75),
    reading(2.5, power_mw=-3.0),
    reading(5 + 1 / 240),
    reading(35, power_mw=0.0),
    reading(65, power_mw=40.0),
    reading(100),
    reading(-5),
    reading(0, facility_code="B", lat=-30.001, lon=150.001),
    *(
        reading(110 + 5 * step, unit_code="SPIKY", power_mw=power)
        for step, power in enumerate((1, 3, 1, 9, 4, 8, 0))
    ),
    reading(7 * MINUTES_PER_DAY - 5),
    reading(7 * MINUTES_PER_DAY),
    *(reading(10, **{column: None}) for column in reading()),
    *(
        reading(15, **{column: NAN})
        for column in ("power_mw", "emissions_t", "lat", "lon")
    ),
    *(
        reading(9000, facility_code="INF", **{column: -math.inf})
        for column in ("power_mw", "emissions_t", "lat")
    ),
    *(
        reading(0, unit_code="A9", timestamp=text)
        for text in (
            "",
            "now",
            "2026",
            "2026-02-30T00:00:00",
            to_iso_timestamp(0) + " ",
        )
    ),
    reading(0, unit_code="OLD", timestamp="1969-12-31T23:42:30Z"),
    reading(0, unit_code="OLD", timestamp="1970-01-01T00:07:30Z", power_mw=20.0),
    *(
        reading(20, facility_code=code, unit_code=code)
        for code in ("", "  ", "a", "A\t")
    ),
    *(
        reading(5 * step, facility_code="N", facility_name=name)
        for step, name in enumerate(EDGE_CASE_NAMES)
    ),
    *(
        reading(
            MIDNIGHT_OFFSET_MINUTES + offset,
            facility_code="B",
            unit_code="B1",
            power_mw=100.0 + offset,
            emissions_t=offset % 7,
        )
        for offset in (
            -70,
            -60,
            -55,
            -30,
            -5,
            0,
            5,
            55,
            MINUTES_PER_DAY - 10,
            MINUTES_PER_DAY + 20,
            2 * MINUTES_PER_DAY - 15,
            2 * MINUTES_PER_DAY + 20,
        )
    ),
    *(
        reading(
            MIDNIGHT_OFFSET_MINUTES + minutes, facility_code="H", facility_name=name
        )
        for minutes, name in zip(
            (
                -20,
                -10,
                -5,
                0,
                10,
                20,
                30,
                MINUTES_PER_DAY,
                2 * MINUTES_PER_DAY,
                3 * MINUTES_PER_DAY,
                3 * MINUTES_PER_DAY + 5,
            ),
            "XYXXYZXXYYX",
        )
    ),
]

RECEIVED_LOG = [
    *[log_row(10, 11)] * 2,
    log_row(10, 12, unit_code="A2", power_mw=0.0625, emissions_t=NAN),
    log_row(10, 12, unit_code=None, power_mw=None),
    log_row(10, 12, facility_name=None, emissions_t=-0.0001),
    log_row(10, 3 * MINUTES_PER_DAY, power_mw=9.0),
    log_row(5, 11),
    log_row(5, 59.99),
    log_row(0, 60),
    log_row(0, 2 * MINUTES_PER_DAY, power_mw=11.0, emissions_t=0.75),
    log_row(None, 5 * MINUTES_PER_DAY),
    log_row(None, 0, facility_code="TIMELESS"),
    log_row(20, 20, facility_code=None),
    log_row(20, 20, facility_code=" A", facility_name=" Alpha "),
    log_row(9 * MINUTES_PER_DAY, 20, facility_code="a", latitude=None),
    log_row(0, 0, facility_code="FAR", latitude=91.0, power_mw=math.inf),
    log_row(
        0, 0, facility_code="EDGE", latitude=-90.0, longitude=180.0, power_mw=1234.5
    ),
    log_row(0, 0, facility_code="LOST", longitude=NAN),
    *(log_row(0, 1, facility_code="N", facility_name=name) for name in EDGE_CASE_NAMES),
    *(
        log_row(
            MIDNIGHT_OFFSET_MINUTES + minutes,
            MINUTES_PER_DAY - minutes,
            facility_code="B",
        )
        for minutes in (-25, -15, -5, 5, 15.001, 24, 35)
    ),
]

CATALOGUE_RESPONSES = [
    catalogue_response(
        1, [entry("A", "Old"), entry("B", "Beta"), entry("C"), entry(None), entry("D ")]
    ),
    catalogue_response(
        2,
        [entry("A", "First"), entry("A"), {"code": "C", "name": None}, entry("E", "")],
    ),
    catalogue_response(0, [entry("B", 'Beta\n"II"', -30, 150)], fetched=5),
    catalogue_response(
        3,
        [
            7,
            None,
            "text",
            {"code": "F", "location": "unknown"},
            entry("G", lat="north"),
            entry("D"),
        ],
    ),
    catalogue_response(4, json.dumps({"data": [entry("CUT"), entry("CUT2")]})[:-20]),
    catalogue_response(5, json.dumps({"data": [entry("TRAILING")]}) + " x"),
    catalogue_response(6, json.dumps([{"data": [entry("WRAPPED")]}])),
    catalogue_response(7, json.dumps({"data": entry("NO_LIST")})),
    catalogue_response(8, str({"data": [entry("QUOTES")]})),
    *(
        catalogue_response(response_id, body)
        for response_id, body in enumerate((None, "", "null", "{}", "<html>", []), 9)
    ),
    catalogue_response(20, [entry("ISLAND")], network_id="ISLE"),
    catalogue_response(21, [entry("A", "Retired")], fetched=9, status_id="retired"),
]

_BASE_METRIC_BODY = metric_body(series("U1", (0, 1.0), (5, 2.0), (5, 2.0)))
_MALFORMED_POINTS = ["junk", None, [], [to_iso_timestamp(5)], ["--", 2]]

METRIC_RESPONSES = [
    metric_response(
        1,
        "A",
        "power",
        metric_body(series("A1", (0, 1), (5, 2.5), (10, None)), series("A2", (0, 7))),
    ),
    metric_response(
        2,
        "A",
        "emissions",
        metric_body(series("A2", (0, 0.7), (0, None)), series("A1", (5, "n/a"))),
        206,
    ),
    metric_response(
        3,
        "B",
        "power",
        metric_body(series(" B1", (-5, 1), *_MALFORMED_POINTS, (10, 3))),
    ),
    metric_response(
        4,
        "B",
        "emissions",
        metric_body(series(" B1", *((5 * step, step) for step in range(9))), 5),
        429,
    ),
    metric_response(
        5, "C", "power", metric_body({"columns": None}, series(None, (0, 1)))
    ),
    metric_response(
        6,
        "C",
        "emissions",
        metric_body(
            series(None, (0, 1), (7 * MINUTES_PER_DAY, 1), (5, {"v": 1}), (10, True))
        ),
    ),
    metric_response(8, "D", "power", _BASE_METRIC_BODY),
    metric_response(7, "D", "power", _BASE_METRIC_BODY, 500, fetched=1),
    metric_response(9, "D", "emissions", _BASE_METRIC_BODY),
    *(
        metric_response(10 + 2 * index + offset, code, metric, _BASE_METRIC_BODY)
        for index, code in enumerate(("D ", "E", "F", "UNLISTED", None))
        for offset, metric in enumerate(("power", "emissions"))
    ),
    metric_response(30, "A", "price", _BASE_METRIC_BODY),
    *(
        metric_response(response_id, "G", "power", body)
        for response_id, body in enumerate(
            (
                None,
                "",
                "null",
                "[]",
                _BASE_METRIC_BODY[:-1],
                _BASE_METRIC_BODY + "}",
                _BASE_METRIC_BODY + _BASE_METRIC_BODY,
                "{}",
                '{"data": 3}',
                metric_body(),
            ),
            40,
        )
    ),
]

MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

PERIOD_RESPONSES = [
    *(
        period_response(
            start,
            start + MINUTES_PER_WEEK,
            2 * start + offset,
            "A",
            metric,
            metric_body(series("A1", (start, 4))),
        )
        for start in (0, MINUTES_PER_WEEK)
        for offset, metric in enumerate(("power", "emissions"))
    ),
    period_response(0, MINUTES_PER_WEEK, 2, "B", "power", _BASE_METRIC_BODY),
    period_response(0, MINUTES_PER_WEEK, 3, "B", "emissions", _BASE_METRIC_BODY),
    period_response(
        0, MINUTES_PER_WEEK, 4, "B", "emissions", _BASE_METRIC_BODY, status=500
    ),
    period_response(
        MINUTES_PER_WEEK,
        MINUTES_PER_WEEK + MINUTES_PER_DAY,
        5,
        "A",
        "power",
        metric_body(series("A1", (MINUTES_PER_WEEK, 5))),
        fetched=9,
    ),
    period_response(
        5,
        15,
        6,
        "A",
        "power",
        metric_body(series("A1", (0, 9), (5, None), (10, 8), (10, 3), (15, 9))),
    ),
    period_response(
        0, 5, 7, "A", "power", metric_body(series("A2", (0, 1))), fetched=-1
    ),
    period_response(0, 5, 8, "A", "price", _BASE_METRIC_BODY),
    period_response(0, 5, 9, None, "power", _BASE_METRIC_BODY),
    period_response(0, 5, 10, "E", "power", "<html>"),
]

_VALID_CSV_LINE = f"Alpha,A,A1,1.5,0.25,{to_iso_timestamp(0)},-33.5,151"
_EDGE_CASE_CSV_LINES = [
    _VALID_CSV_LINE,
    _VALID_CSV_LINE,
    "",
    "  ",
    _VALID_CSV_LINE + ",",
    _VALID_CSV_LINE.rpartition(",")[0],
    f'"New ""N"", Ltd\\", NEW ,"N/A","+1e2",.5,{to_iso_timestamp(0.125)},-30.,1.5E2',
    f'"New ""N"", Ltd\\", NEW ,N1,"+1e2",.5,{to_iso_timestamp(0.125)},-30.,1.5E2',
    f" ,\t,none,0,-0.0004,{to_iso_timestamp(5)},1,2",
    f"Alpha,A,A1,offline,0.25,{to_iso_timestamp(0)},-1,1",
    f"Alpha,A,A1,1d,0.25,{to_iso_timestamp(0)},-2,2",
    "Alpha,A,A1,1,1,soon,-3,3",
    f'"{"," * 50_000}",COMMAS,C1,1,1,{to_iso_timestamp(0)},1,1',
    ',"",NULL,NaN,nan,None,null,NA',
]

READING_FILES = [
    {"file_id": file_id, "landed_at": at(landed_minutes), "content": content}
    for file_id, (landed_minutes, content) in enumerate(
        [
            (5, f"{CSV_HEADER}\n{_VALID_CSV_LINE}\n"),
            (0, f"{CSV_HEADER}\n{_VALID_CSV_LINE}\n"),
            (0, f"{CSV_HEADER}\n{_VALID_CSV_LINE}\n"),
            (0, f"{CSV_HEADER}\n{_VALID_CSV_LINE}"),
            (0, CSV_HEADER),
            (0, ""),
            (0, "\r\n".join([CSV_HEADER, *_EDGE_CASE_CSV_LINES])),
        ]
    )
]

TOPIC_MESSAGES = delivery_rows(
    [
        payload(10),
        payload(10),
        payload(5, facility_code="B"),
        payload(
            30, facility_code=" A", power_mw="1.5", emissions_t=NAN, remark="extra"
        ),
        payload(
            0,
            facility_code="NEW",
            facility_name="two\nlines \U0001f50b",
            unit_code=None,
            lat=math.inf,
        ),
        payload(0, facility_code=None),
        payload(0, timestamp=None),
        b" \n" + payload(0) + b"\r\n",
        payload(0, without="unit_code", power_mw=NAN),
        payload(0, power_mw=None, timestamp="soon"),
        payload(0, lon=True),
        payload(0, timestamp=1778248800),
        payload(0)[:-1],
        payload(0) + payload(5),
        payload(0) + b"," + payload(5),
        payload(0) + b"]}",
        b"[" + payload(0) + b"]",
        payload(0).replace(b'"', b"'"),
        payload(0).replace(b"Alpha", b"\xff"),
        payload(0).replace(b"Alpha", b"\xed\xa0\x80"),
        b"",
        b"null",
    ]
)

TABLES = {
    "catalogue_responses": CATALOGUE_RESPONSES,
    "metric_responses": METRIC_RESPONSES,
    "period_responses": PERIOD_RESPONSES,
    "raw_readings": RAW_READINGS,
    "reading_files": READING_FILES,
    "topic_messages": TOPIC_MESSAGES,
    "received_log": RECEIVED_LOG,
}
