"""Test time functions against Python's datetime in session time zones with DST and offset changes."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from playmart.functions.times import (
    CALENDAR_PARTS,
    epoch_millis,
    format_timestamp_millis,
    utc_day,
    utc_time,
    week_start,
)
from tests.builders import make_df, to_epoch_millis
from tests.compare import assert_rows

TIMESTAMPS = [
    *(
        "1970-01-01",
        "2018-12-31 00:00:00.120",
        "2021-01-03 23:59:59.999",
        "2024-02-29",
        "2099-12-31 23:59:59.999",
    ),
    *("2025-03-09 02:30", "2024-11-03 01:30", "2024-10-06 02:15", "2011-12-30 12:00"),
]


@pytest.fixture(
    params=["UTC", "America/Los_Angeles", "Australia/Lord_Howe", "Pacific/Apia"]
)
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param)
    return session


def test_time_functions_are_independent_of_session_time_zone(session):
    def build_expected_row(text: str) -> tuple:
        dt = datetime.fromisoformat(text)
        calendar_parts = (
            dt.hour,
            dt.day,
            dt.isocalendar().week,
            dt.month,
            dt.year,
            dt.weekday(),
        )
        monday = dt.date() - timedelta(days=dt.weekday())
        return (
            dt,
            to_epoch_millis(text),
            dt.isoformat(" ", "milliseconds"),
            dt.date(),
            monday,
            *calendar_parts,
        )

    timestamp_col = utc_time(col("ts"))
    result_df = make_df(
        session, "ts bigint", [(to_epoch_millis(text),) for text in TIMESTAMPS]
    ).select(
        timestamp_col,
        epoch_millis(timestamp_col),
        format_timestamp_millis(timestamp_col),
        utc_day(col("ts")),
        week_start(timestamp_col),
        *(extract_part(timestamp_col) for extract_part in CALENDAR_PARTS.values()),
    )
    assert_rows(result_df, [build_expected_row(text) for text in TIMESTAMPS])
