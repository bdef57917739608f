from __future__ import annotations

import math
from datetime import datetime, timedelta
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, settings
from tipsight.functions import calendar, numeric, parsing
from tipsight.functions.periods import period_label, period_start

TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    *(datetime(2023, 1, 1) + timedelta(hours=173 * step) for step in range(120)),
]


@pytest.mark.parametrize(
    "code",
    [
        "H",
        "D",
        "W",
        "M",
        "Q",
        "Y",
        "W-MON",
        "W-SUN",
        "Q-JAN",
        "Q-MAR",
        "Y-JUN",
        "A-DEC",
    ],
)
def test_periods_match_pandas(spark, code):
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in TIMESTAMPS], "at timestamp_ntz"
    )
    result = df.select("at", period_start("at", code), period_label("at", code))
    frequency = {"H": "h", "A-DEC": "Y-DEC"}.get(code, code)
    for timestamp, start, label in result.collect():
        period = pd.Period(timestamp, frequency)
        assert (start, label) == (period.start_time, str(period))


@pytest.mark.parametrize("code", ["", "X", "d", "W-", "W-JAN", "M-JAN", "Q-MON"])
def test_unknown_period_codes_are_rejected(spark, code):
    with pytest.raises(ValueError, match="Unknown period code"):
        period_start("at", code)


def test_time_differences_ignore_daylight_saving(spark):
    start = datetime(2024, 3, 3, 2, 30)
    pairs = [
        (start, start + timedelta(weeks=1, microseconds=offset)) for offset in (-1, 0)
    ]
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    durations_df = df.select(
        calendar.micros_between(df.a, df.b), calendar.whole_weeks_between(df.a, df.b)
    )
    assert collect_sorted_rows(durations_df) == [
        (604_799_999_999, 0),
        (604_800_000_000, 1),
    ]


def test_percentages_round_half_to_even(spark):
    cases = [(part, whole) for whole in (3, 800, 4000, 20_000) for part in range(4)]
    df = spark.createDataFrame([*cases, (0, 0)], "part bigint, whole bigint")
    result = df.select("*", numeric.rounded_percentage(df.part, df.whole))
    for part, whole, percentage in result.collect():
        assert percentage == (
            float(round(Fraction(100 * part, whole), 2)) if whole else None
        )


def test_reciprocal_sums_are_accurate_within_and_beyond_lookup_table(spark):
    starts = (1, 2, 31, 32, 33, 1000, 10**12)
    lengths = (0, 1, 2, 40, 100_000)
    cases = [(start, start + length) for start in starts for length in lengths]
    df = spark.createDataFrame(cases, "start bigint, stop bigint")
    sums_df = df.select("*", numeric.reciprocal_sum(F.col("start"), F.col("stop")))
    for start, stop, total in sums_df.collect():
        expected = math.fsum(1 / n for n in range(start, stop))
        assert total == pytest.approx(expected, rel=1e-12, abs=0)


def test_clip_preserves_nulls(spark):
    df = spark.createDataFrame([(-1.0,), (0.5,), (2.0,), (None,)], "x double")
    assert collect_sorted_rows(df.select(numeric.clip(df.x, 0, 1))) == [
        (None,),
        (0,),
        (0.5,),
        (1,),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "parse, expected",
    [
        (
            parsing.parse_id,
            {" 007.0 ": 7, "7.5": None, "9" * 19: None, "7\n": None, "": None},
        ),
        (parsing.parse_tip, {"TRUE": 1, " 0.0": 0, "nan": None}),
        (
            parsing.parse_timestamp,
            {
                "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
                "2024-02-29": datetime(2024, 2, 29),
                "2023-02-29": None,
                "2024-01-01 10:00:00+01:00": None,
            },
        ),
        (
            lambda text: parsing.parse_csv_fields(text, 3),
            {'a,"b,""c""",': ["a", 'b,"c"', None], 'a,b"c,d': None, "a,b": None},
        ),
    ],
)
def test_parsers(spark, parse, expected, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert dict(df.select("text", parse(df.text)).collect()) == expected
