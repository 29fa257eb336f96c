"""Reading numbers, dates and delivered fields out of text, on odd values built here."""

from __future__ import annotations

from decimal import Decimal

from tillroll.functions import (
    is_calendar_date_id,
    is_exact_timestamp_text,
    is_unreadable_number,
    read_decimal,
    round_measure,
    timestamp_text_date,
    timestamp_text_hour,
)
from tillroll.functions.numbers import is_valid_int_field, is_valid_number_field, read_int_field
from tillroll.functions.text import drop_trailing_cr, normalized_type


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_read_decimal_accepts_numbers_and_rounds_half_up(spark):
    cases = {
        " 12 ": Decimal("12.0000"), "1e3": Decimal("1000.0000"), "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"), "+5": Decimal("5.0000"), "5.": Decimal("5.0000"),
        "-12.50": Decimal("-12.5000"), "0.00004": Decimal("0.0000"), "1E-2": Decimal("0.0100"),
    }
    got = dict(_one_col(spark, list(cases)).select("v", read_decimal("v").alias("d")).collect())
    assert got == cases


def test_read_decimal_rejects_junk_and_overflow(spark):
    junk = ["1,000", "$5", "NaN", "N/A", "   ", "", "1.0x", "99999999999999999", "Infinity", "１２", "1 2",
            "1\n2", None]
    rows = _one_col(spark, junk).select("v", read_decimal("v").alias("d")).collect()
    assert all(r.d is None for r in rows), rows


def test_unreadable_flags_only_nonblank_text(spark):
    df = _one_col(spark, ["12", "", "   ", None, "N/A", "$12.00"])
    got = dict(df.select("v", is_unreadable_number("v").alias("bad")).collect())
    assert got == {"12": False, "": False, "   ": False, None: False, "N/A": True, "$12.00": True}


def test_round_measure_maps_nan_to_null(spark):
    df = _one_col(spark, [float("nan"), None, 2.5, -0.0, 0.00005], "double")
    got = [r.d for r in df.select(round_measure("v").alias("d")).collect()]
    assert got == [None, None, Decimal("2.5000"), Decimal("0.0000"), Decimal("0.0001")]


def test_timestamp_text_needs_exact_real_time(spark):
    df = _one_col(spark, ["2024-03-10 02:30:00", "2023-02-30 10:00:00", "2023-1-5 10:00:00",
                          "2023-01-05 24:00:00", "2023-01-05T10:00:00", "2023-01-05 10:00:00 ", None])
    got = [(r.ok, r.d, r.h) for r in df.select(is_exact_timestamp_text("v").alias("ok"),
                                               timestamp_text_date("v").alias("d"),
                                               timestamp_text_hour("v").alias("h")).collect()]
    import datetime
    assert got[0] == (True, datetime.date(2024, 3, 10), 2)
    assert all(not ok and d is None and h is None for ok, d, h in got[1:])


def test_calendar_date_ids(spark):
    df = _one_col(spark, ["20240229", "20230229", "2023-01-05", "2023010", "20231301", None])
    assert [r[0] for r in df.select(is_calendar_date_id("v")).collect()] == [True, False, False, False, False,
                                                                          False]


def test_delivered_integer_and_number_fields(spark):
    df = _one_col(spark, ["", "7", "-7", "007", "x1", "\"2", "+3", " 4", "2147483648", None])
    got = [(r.v, r.ok, r.i) for r in df.select("v", is_valid_int_field("v").alias("ok"),
                                               read_int_field("v").alias("i")).collect()]
    assert got == [("", True, None), ("7", True, 7), ("-7", True, -7), ("007", True, 7), ("x1", False, None),
                   ("\"2", False, None), ("+3", False, None), (" 4", False, None),
                   ("2147483648", False, None), (None, True, None)]
    nums = _one_col(spark, ["", "1.50", "1e2", "\"0.00", "NaN", "-.5"])
    assert [r[0] for r in nums.select(is_valid_number_field("v")).collect()] == [True, True, True, False, False,
                                                                                True]


def test_text_helpers(spark):
    df = _one_col(spark, ["a|b\r", "a|b", "\r", "Sale ", " SALE", "return"])
    assert [r[0] for r in df.select(drop_trailing_cr("v")).collect()][:3] == ["a|b", "a|b", ""]
    assert [r[0] for r in df.select(normalized_type("v")).collect()][3:] == ["sale", "sale", "return"]
