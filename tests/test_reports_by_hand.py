"""Reports over six made-up flights, compared with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from skylag import schemas
from skylag.__main__ import main
from skylag.operators import reports
from skylag.operators import warehouse as wh

SUNDAY, TUESDAY = dt.date(2031, 5, 4), dt.date(2031, 6, 3)

# Number, date, carrier, name, origin, destination, type, departure, delays, status; all made up.
FLIGHTS = [
    (" qx1 ", SUNDAY, "qx", "QUILL air", "lum", "ter", "domestic", "06:10:00", 16, 16, "landed"),
    ("QX2", SUNDAY, "QX", "Quill Air", "LUM", "TER", "domestic", "6:59:59", 15, 15, "CANCELLED"),
    ("QX3", TUESDAY, "QX", "Quill Air", "TER", "LUM", "International", "17:00:00", None, 61, "landed"),
    ("VB1", TUESDAY, "VB", "Vela", "LUM", "TER", "domestic", "12:30:00", None, None, "landed"),
    ("VB2", TUESDAY, "VB", "Vela", "LUM", "TER", "domestic", "25:00:00", None, 60, None),
    ("N9", TUESDAY, None, None, "TER", "LUM", "international", None, None, -5, "landed"),
    # Without a number: stored, but in no report on cleaned flights.
    (None, TUESDAY, "VB", "Vela", "LUM", "TER", "domestic", "12:00:00", 40, 400, "landed"),
]
FIELDS = ["flight_number", "flight_date", "airline_code", "airline_name", "origin_airport",
          "destination_airport", "flight_type", "scheduled_departure", "departure_delay",
          "arrival_delay", "flight_status"]

ORDERED = {
    "airline_performance": [("QX", 3, 2, 30.67, 66.67), ("VB", 2, 1, 30.0, 50.0), (None, 1, 0, -5.0, 0.0)],
    "delay_category_counts": [("moderate", 2), ("no delay", 2), ("minor", 1), ("severe", 1)],
    "status_counts": [("landed", 4), ("cancelled", 1)],
    "airline_type_stats": [("QX", "international", 1, 1, 61.0, 100.0), ("VB", "domestic", 1, 1, 30.0, 100.0),
                           ("QX", "domestic", 2, 1, 15.5, 50.0)],
    "top_airlines_by_rate": [("QX", "international", 1, 1, 61.0, 100.0), ("VB", "domestic", 1, 1, 30.0, 100.0),
                             ("QX", "domestic", 2, 1, 15.5, 50.0)],
    "top_airlines_by_avg_delay": [("QX", "international", 1, 1, 61.0, 100.0),
                                  ("VB", "domestic", 1, 1, 30.0, 100.0), ("QX", "domestic", 2, 1, 15.5, 50.0)],
    "most_delayed_routes": [("LUM", "TER", "LUM-TER", 4, 2, 22.75, 50.0), ("TER", "LUM", "TER-LUM", 2, 1, 28.0, 50.0)],
    "route_type_stats": [("TER-LUM", "international", 2, 1, 28.0, 50.0, 28.0),
                         ("LUM-TER", "domestic", 3, 2, 22.75, 66.67, 22.75)],
    "top_routes_by_avg_delay": [("TER-LUM", "international", 2, 1, 28.0, 50.0, 28.0),
                                ("LUM-TER", "domestic", 3, 2, 22.75, 66.67, 22.75)],
    "daily_delay_rate": [(SUNDAY, 2, 1, 50.0), (TUESDAY, 3, 2, 66.67)],
    "time_of_day_delay_rate": [("morning", 2, 1, 50.0), ("afternoon", 1, 0, 0.0), ("evening", 1, 1, 100.0),
                               ("night", 1, 1, 100.0)],
    "weekday_delay_rate": [(0, "Sunday", 2, 1, 50.0), (2, "Tuesday", 3, 2, 66.67)],
}
UNORDERED = {
    "airline_summary": [("QX", "Quill Air", "domestic", 2, 1, 15.5, 50.0, 1),
                        ("QX", "Quill Air", "international", 1, 1, 61.0, 100.0, 0),
                        ("VB", "Vela", "domestic", 2, 1, 30.0, 50.0, 0),
                        (None, None, "international", 1, 0, -5.0, 0.0, 0)],
    "route_summary": [("LUM-TER", "LUM", "TER", "domestic", 4, 2, 22.75, 50.0),
                      ("TER-LUM", "TER", "LUM", "international", 2, 1, 28.0, 50.0)],
    "time_summary": [("morning", 2, 1, 15.5), ("afternoon", 1, 0, 0.0), ("evening", 1, 1, 61.0),
                     ("night", 2, 1, 27.5)],
    "flight_insights": [(6, 3, 1, 24.5, 50.0, SUNDAY, TUESDAY)],
    "flight_stats": [(6, 3, 24.5, SUNDAY, TUESDAY)],
    "overview_kpis": [(6, 3, 1, 24.5, 50.0, 4, 2)],
    "season_delay_rate": [(False, "Non-Monsoon", 2, 1, 15.5, 50.0), (True, "Monsoon", 3, 2, 29.0, 66.67)],
    "airport_performance": [("origin", "LUM", 4, 2, 22.75, 50.0), ("origin", "TER", 2, 1, 28.0, 50.0),
                            ("destination", "TER", 4, 2, 22.75, 50.0), ("destination", "LUM", 2, 1, 28.0, 50.0)],
}


@pytest.fixture(scope="module")
def stored(spark):
    rows = [tuple({"id": n, **dict(zip(FIELDS, f))}.get(c) for c in schemas.RAW_FLIGHTS.fieldNames())
            for n, f in enumerate(FLIGHTS)]
    return spark.createDataFrame(rows, schemas.RAW_FLIGHTS)


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_report(stored, name):
    assert [tuple(r) for r in getattr(reports, name)(wh.fact_from_raw(stored)).collect()] == ORDERED[name]


@pytest.mark.parametrize("name", UNORDERED)
def test_report(stored, name):
    found = [tuple(r) for r in getattr(reports, name)(wh.fact_from_raw(stored)).collect()]
    assert sorted(found, key=str) == sorted(UNORDERED[name], key=str)


def test_stored_rows_are_counted_as_they_are(stored):
    assert [tuple(r) for r in reports.raw_totals(stored).collect()] == [(7, 2)]
    assert {tuple(r) for r in reports.raw_type_counts(stored).collect()} == {
        ("domestic", 5), ("International", 1), ("international", 1)}
    assert [tuple(r) for r in reports.raw_status_counts(stored).collect()] == [
        ("landed", 5), ("CANCELLED", 1), (None, 1)]
    assert [tuple(r) for r in reports.top_airline_names(stored).collect()] == [
        ("Vela", 3), ("Quill Air", 2), ("QUILL air", 1), (None, 1)]


def test_filters_and_limits_from_the_command_line(spark, stored, tmp_path, capfd):
    stored.write.parquet(f"{tmp_path}/raw_flights.parquet")
    main(["recent_flights", str(tmp_path), "--set", "limit=2", "--set", "flight_type=domestic"])
    shown = capfd.readouterr().out
    assert [n in shown for n in ("VB1", "VB2", "QX1", "QX2", "QX3", "N9")] == [True, True] + [False] * 4
