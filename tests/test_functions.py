"""Golden cases for the column functions, under ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentscope.functions.amounts import first_number, has_several_digit_runs, plain_number
from rentscope.functions.dates import available_from, available_until, open_ended
from rentscope.functions.ids import first_element
from rentscope.functions.postcodes import (
    canonical_postcode,
    normalize_postcode,
    postcode_area,
    postcode_class,
    repaired_postcode,
)
from rentscope.functions.replies import reply_outcome, reply_postcode
from rentscope.operators.cleaning import clean_long_term, drop_inconsistent_rooms
from rentscope.operators.income import short_term_income


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_first_number(session):
    values = ["€ 500,-", "14 m2", "> 5 persons", "€ 1.250,-", "12,50", "-5", "NA", None, "2 months rent", "on request"]
    assert one_column(session, values, first_number) == [500.0, 14.0, 5.0, 1.0, 12.0, 5.0, None, None, 2.0, None]


def test_plain_number(session):
    values = ["1", "1.0", " 95 ", "$1,200.00", None, "52,37", "abc", "", "1.", ".5", "1e5"]
    assert one_column(session, values, plain_number) == [1.0, 1.0, 95.0, None, None, None, None, None, 1.0, 0.5, None]


def test_several_digit_runs(session):
    values = ["€ 1.250,-", "12,50", "€ 500", None, "2 months rent, 3"]
    assert one_column(session, values, has_several_digit_runs) == [True, True, False, False, True]


def test_first_element(session):
    df = session.createDataFrame([(["a", "b"],), ([],), ([None],), (None,)], "x array<string>")
    assert [r[0] for r in df.select(first_element("x")).collect()] == ["a", None, None, None]


POSTCODE_CASES = [
    (None, "missing"), ("", "missing"), ("b", "junk"), ("0", "junk"), ("342HUIS", "junk"),
    ("1052", "partial"), ("1079 HH Amsterdam", "embedded"), ("1016 BL Amsterdam", "embedded"),
    ("1056 LD Amsterdam", "embedded"), ("Nederland 1091 TS", "embedded"), ("1012 BC Amsterdam", "embedded"),
    ("1052 WL", "keep"), ("1052wl", "keep"), ("1052 wl", "keep"), (" 1052 WL ", "embedded"),
    ("Amsterdam", "keep"), ("1052\n", "keep"), ("x1052WLy", "keep"), ("1052WL_", "keep"),
]


def test_postcode_class(session):
    values = [v for v, _ in POSTCODE_CASES]
    assert one_column(session, values, postcode_class) == [c for _, c in POSTCODE_CASES]


def test_repaired_postcode(session):
    rows = [(v, c) for v, c in POSTCODE_CASES]
    df = session.createDataFrame(rows, "raw string, cls string").withColumn("found", F.lit("1000 AA"))
    got = [r[0] for r in df.select(repaired_postcode("raw", "cls", "found")).collect()]
    expected = ["1000AA"] * 6 + ["1079HH", "1016BL", "1056LD", "1091TS", "1012BC", "1052WL", "1052wl", "1052wl",
                                 "1052WL", "Amsterdam", "1052", "x1052WLy", "1052WL"]
    assert got == expected


def test_normalize_is_idempotent(session):
    values = ["1052 WL", "n/a", "-", " 10-52 wl ", None, "ÄÖ1052"]
    once = one_column(session, values, normalize_postcode)
    assert once == ["1052WL", "na", "", "1052wl", None, "1052"]
    assert one_column(session, once, normalize_postcode) == once
    assert one_column(session, values, canonical_postcode)[3] == "1052WL"


def test_postcode_area(session):
    assert one_column(session, ["1052WL", "1052", "105", "A052WL", None], postcode_area) == [
        "1052", "1052", None, None, None]


def test_room_filter_and_income(session):
    rows = [
        ("Entire home/apt", 2.0, True, 200.0), ("Entire home/apt", 0.0, True, 100.0),
        ("Entire home/apt", None, True, 100.0), ("Private room", 1.0, True, 100.0),
        ("Private room", 2.0, False, 200.0), ("Private room", None, False, None),
        ("Shared room", 0.0, True, 0.0), ("Shared room", None, True, None),
        (None, 1.0, True, 100.0), (None, 2.0, False, 200.0),
    ]
    # NULL room type with 2 bedrooms is kept: only private rooms are filtered.
    rows[-1] = (None, 2.0, True, 200.0)
    df = session.createDataFrame(rows, "room_type string, bedrooms double, kept boolean, income double")
    df = df.withColumn("price", F.lit(100.0))
    got = df.select(short_term_income(F.col("room_type"), F.col("price"), F.col("bedrooms")).alias("i")).collect()
    assert [r.i for r in got] == [r[3] for r in rows]
    kept = {(r.room_type, r.bedrooms) for r in drop_inconsistent_rooms(df).collect()}
    assert kept == {(r[0], r[1]) for r in rows if r[2]}


def test_fill_policy(session):
    rows = [("A", "€ 500,-", "€ 50", "€ 25"), ("A", "€ 700,-", "-", "NA"), ("A", "on request", "€ 40", "€ 10")]
    cols = "postalCode string, rent string, additionalCostsRaw string, registrationCost string"
    raw = session.createDataFrame(rows, cols).withColumns(
        {c: F.lit(None).cast("string") for c in ("deposit", "areaSqm", "matchCapacity", "availability")}
    )

    def incomes(df):
        return [r[0] for r in df.select(F.col("rent") + F.col("additionalCostsRaw") + F.col("registrationCost")).collect()]

    assert incomes(clean_long_term(raw)) == [575.0, 700.0, 50.0]
    assert incomes(clean_long_term(raw, fill=("rent",))) == [575.0, None, 50.0]


def test_availability(session):
    values = ["2024-02-20 - 2025-03-24", "2023-07-26 - Indefinite period", "Immediately - Indefinite period",
              "2024-03-01 - 2023-01-01", None, "2023-02-30 - 2024-01-01", "soon"]
    import datetime as dt

    d = dt.date
    assert one_column(session, values, available_from) == [d(2024, 2, 20), d(2023, 7, 26), None, d(2024, 3, 1),
                                                           None, None, None]
    assert one_column(session, values, available_until) == [d(2025, 3, 24), None, None, d(2023, 1, 1),
                                                            None, d(2024, 1, 1), None]
    assert one_column(session, values, open_ended) == [False, True, True, False, None, False, None]


def test_reply_parsing(session):
    # Reply bodies below are made up for the test.
    rows = [
        (200, '{"address": {"postcode": "1052 WL"}}'),
        (200, '{"address": {"road": "x"}}'),
        (200, '{"error": "Unable to geocode"}'),
        (429, "<html><body>429</body></html>"),
        (200, '{"address": {"postcode": "1052'),
        (500, None),
        (200, '{"address": {"postcode": "1052"}}'),
    ]
    df = session.createDataFrame(rows, "status int, body string").withColumn("pc", reply_postcode("body"))
    got = [(r.pc, r.o) for r in df.select("pc", reply_outcome("status", "body", "pc").alias("o")).collect()]
    assert got == [("1052 WL", "found"), (None, "not_found"), (None, "not_found"), (None, "failed"),
                   (None, "failed"), (None, "failed"), ("1052", "found")]
