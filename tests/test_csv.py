import logging
import math

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from gridflow.operators.cleaning import malformed_lines, well_formed
from gridflow.plans.cleaning import load_by_header, load_records
from gridflow.schemas import READING_FILE
from gridflow.sources import csv
from gridflow.sources.tables import Table
from tests.odd_tables import EDGE_CASE_NAMES, READING_FILES
from tests.support import (
    CSV_HEADER,
    NAN,
    Interrupted,
    collect_multiset,
    list_data_files,
    make_df,
    to_iso_timestamp,
    make_raw_df,
    reading,
    collect_tuples,
)

texts = st.none() | st.text(' ",\\\r\n\t#Na\x00\ufffe\ufeff') | st.text()


@given(st.lists(st.tuples(texts, texts, st.none() | st.floats()), min_size=30))
@example(
    [
        (name, name, number)
        for name in EDGE_CASE_NAMES
        for number in (NAN, -math.inf, 5e-324, 0.1 + 0.2)
    ]
)
def test_cache_round_trip_is_lossless(spark, tmp_path_factory, cases):
    rows = [
        reading(facility_name=name, timestamp=timestamp, lon=number)
        for name, timestamp, number in cases
    ]
    raw_df = make_raw_df(spark, [*rows, dict.fromkeys(reading())])
    path = str(tmp_path_factory.mktemp("cache") / "raw.csv")
    csv.write_cache(raw_df, path)
    assert collect_multiset(
        well_formed(csv.read_cache(spark, path))
    ) == collect_multiset(raw_df)


def test_existing_cache_is_logged_and_not_overwritten(spark, tmp_path, caplog):
    path = str(tmp_path / "raw.csv")
    assert csv.write_cache(make_raw_df(spark, [reading(0)]), path)
    with caplog.at_level(logging.INFO, "gridflow"):
        assert not csv.write_cache(make_raw_df(spark, [reading(5)]), path)
    (file,) = list_data_files(tmp_path / "raw.csv", ".csv")
    assert (
        file.read_text()
        == f"{CSV_HEADER}\nAlpha,A,A1,10.0,1.0,{to_iso_timestamp(0)},-33.5,151.0\n"
    )
    assert "exists" in caplog.text


def test_interrupted_write_leaves_no_cache(spark, tmp_path):
    def write_then_interrupt(directory: str) -> None:
        csv.write_csv(make_raw_df(spark, [reading()]), directory)
        raise Interrupted

    with pytest.raises(Interrupted):
        csv.cache_if_absent(spark, str(tmp_path / "raw.csv"), write_then_interrupt)
    assert list(tmp_path.iterdir()) == []


def test_incomplete_external_directory_is_not_reused_or_deleted(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(CSV_HEADER)
    with pytest.raises(FileExistsError):
        csv.write_cache(make_raw_df(spark, [reading()]), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["part-0.csv"]


def test_cache_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        CSV_HEADER.replace("lat,lon", "lon,lat") + "\nAlpha,A,A1,1,1,,151,-33\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv.read_cache(spark, str(tmp_path / "raw.csv")).collect()


def test_directory_and_table_sources_yield_same_records(spark, tmp_path):
    for file in READING_FILES:
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["content"].encode())
    table_records_df = csv.parse_lines(
        csv.explode_content_lines(make_df(spark, READING_FILE, READING_FILES))
    )
    assert collect_multiset(
        well_formed(csv.read_landed(spark, str(tmp_path)))
    ) == collect_multiset(well_formed(table_records_df))
    assert malformed_lines(table_records_df).count() == 5


def test_malformed_lines_are_quarantined_with_source_file(spark, tmp_path):
    # The last two lines are intentionally malformed test data.
    lines = [
        CSV_HEADER,
        '"a, ""b""\\", A ,NA,1e2,,soon,-1,1',
        "a,A,A1,offline,1,,1,1",
        "too,few",
    ]
    (tmp_path / "landed.csv").write_text("\n".join(lines))
    readings = Table(spark, tmp_path / "readings")
    quarantine = Table(spark, tmp_path / "quarantine")
    load_records(
        csv.read_landed(spark, str(tmp_path / "landed.csv")), readings, quarantine
    )
    loaded = collect_tuples(readings.read().drop("source_file"))
    assert loaded == [('a, "b"\\', " A ", None, 100.0, None, "soon", -1.0, 1.0)]
    assert [
        (file.rpartition("/")[2], line)
        for file, line in collect_tuples(quarantine.read())
    ] == [
        ("landed.csv", lines[2]),
        ("landed.csv", lines[3]),
    ]


def test_line_with_excessive_fields_is_flagged_malformed_without_raising(spark):
    content = "\n".join([CSV_HEADER, "," * 50_000, f"{'x' * 50_000},A,A1,1,1,,1,1"])
    records_df = csv.parse_lines(
        csv.explode_content_lines(
            make_df(spark, READING_FILE, [{"file_id": 1, "content": content}])
        )
    )
    assert (malformed_lines(records_df).count(), well_formed(records_df).count()) == (
        1,
        1,
    )


def test_cache_is_marked_complete_when_spark_success_markers_are_disabled(
    spark, tmp_path
):
    session = spark.newSession()
    path = str(tmp_path / "raw.csv")
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    csv.write_cache(make_raw_df(session, [reading(facility_name="NA")]), path)
    assert collect_tuples(
        csv.read_readings(session, path, csv.CACHE), "facility_name"
    ) == [("NA",)]
    assert not csv.write_cache(make_raw_df(session, []), path)


@pytest.mark.parametrize(
    "name", ["," * 50_000, '",' * 50_000, "\x00a\x00", "a\ufffeb"], ids=range(4)
)
def test_loads_large_fields_and_special_characters(spark, tmp_path, name):
    field = '"' + name.replace('"', '""') + '"' if "," in name else name
    (tmp_path / "landed.csv").write_text(
        f"{CSV_HEADER}\n{field},A,A1,1,1,,1,1\n" + '"never closed,A,A1,1,1,,1,1'
    )
    records_df = csv.read_landed(spark, str(tmp_path))
    assert collect_tuples(well_formed(records_df), "facility_name") == [(name,)]
    assert malformed_lines(records_df).count() == 1


def test_success_marker_does_not_affect_parsing(spark, tmp_path):
    (tmp_path / "landed.csv").write_text(
        f"{CSV_HEADER}\nAlpha,A,A1,NA,1,,1,1\nAlpha,A,A1,1d,1,,1,1"
    )
    before = collect_multiset(csv.read_readings(spark, str(tmp_path)))
    (tmp_path / "_SUCCESS").touch()
    assert collect_multiset(csv.read_readings(spark, str(tmp_path))) == before
    assert collect_tuples(
        well_formed(csv.read_readings(spark, str(tmp_path))), "power_mw"
    ) == [(None,)]


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    files = {
        "usual": f"{CSV_HEADER}\nAlpha,A,A1,2,1,soon,-30,150",
        "moved": '\ufeff\r\nlon,"lat",note,timestamp,emissions_t,power_mw,unit_code,facility_code,facility_name\r\n'
        + '150,-30,"a, b",soon,1,2,A1,A,Alpha\r\n' * 200
        + "Alpha,A,A1,2,1,soon,-30,150",
        "lacking": f"{CSV_HEADER.replace('lon', 'Lon')}\nAlpha,A,A1,2,1,soon,-30,150",
        "repeating": f"{CSV_HEADER},lat",
    }
    (tmp_path / "landing").mkdir()
    for name, content in files.items():
        (tmp_path / "landing" / name).write_bytes(content.encode())
    # Use small input splits so that most of a file is read by tasks that never see its header.
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    readings, quarantine, rejected_files = (
        Table(session, tmp_path / name) for name in ("readings", "malformed", "refused")
    )
    load_by_header(
        csv.read_landed_files(session, str(tmp_path / "landing")),
        readings,
        quarantine,
        rejected_files,
    )

    def get_file_names(table: Table) -> list[str]:
        return sorted(
            path.rpartition("/")[2] for path, _ in collect_tuples(table.read())
        )

    assert collect_multiset(readings.read().drop("source_file")) == {
        ("Alpha", "A", "A1", 2.0, 1.0, "soon", -30.0, 150.0): 201
    }
    assert (get_file_names(rejected_files), get_file_names(quarantine)) == (
        ["lacking", "repeating"],
        ["lacking", "moved"],
    )
