from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallylake.functions.parsing import cast_to_declared_type
from tallylake.functions.times import month_start, utc
from tallylake.sources.tables import create_local_df
from tests.helpers import settings, collect_tuples


def convert_texts(spark, texts, declared_type):
    df = create_local_df(spark, [{"text": text} for text in texts], "text string")
    return dict(
        collect_tuples(
            df.withColumn("value", cast_to_declared_type(F.col("text"), declared_type))
        )
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_casts_strings_to_timestamps(spark, zone):
    valid = {
        "2026-03-29": datetime(2026, 3, 29),
        "2026-03-29T02:30:00": datetime(2026, 3, 29, 2, 30),
        "  2026-03-29 02:30:00.5 ": datetime(2026, 3, 29, 2, 30, 0, 500000),
        "2026-03-29T02:30:00.123456Z": datetime(2026, 3, 29, 2, 30, 0, 123456),
        "2026-03-29T02:30:00+05:30": datetime(2026, 3, 28, 21),
        "2026-03-29T02:30:00-01:00 ": datetime(2026, 3, 29, 3, 30),
    }
    invalid = [
        None,
        "",
        "2026",
        "2026-3-1",
        "2026-02-30",
        "2026-03-29Z",
        "2026-03-29\n",
        "2026-03-29T02:30",
        "2026-03-29T24:00:00",
        "2026-03-29T02:30:00.1234567",
        "2026-03-29T02:30:00 UTC",
        "31.04.2026",
        "now",
    ]
    assert convert_texts(spark, [], "timestamp") == {}
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert convert_texts(
            spark, [*valid, *invalid], "timestamp"
        ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    ("declared_type", "valid", "invalid"),
    [
        (
            "integer",
            {" 12 ": 12, "+007": 7, "-2147483648": -(2**31)},
            ["1.5", "1.0", "1e3", "2147483648", "", "1\t"],
        ),
        (
            "float",
            {"3": 3.0, " -2.5": -2.5, "1.5e2": 150.0},
            ["3,20", "tbd", "NaN", "Infinity", "1e99", ".5", "1d"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1", "t", ""]),
        ("enum", {" A ": " A ", "": ""}, [None]),
    ],
)
def test_casts_strings_to_non_timestamp_types(spark, declared_type, valid, invalid):
    assert convert_texts(
        spark, [*valid, *invalid], declared_type
    ) == valid | dict.fromkeys(invalid)


def test_month_start_crosses_year_boundaries():
    assert month_start("2026-12", 1) == utc(2027, 1, 1)
    assert month_start("2026-02", -3) == utc(2025, 11, 1)
