"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from pageflow.functions import (
    case_variants,
    clean_country,
    clean_device,
    equals_ignore_case,
    is_positive,
    exact_amount,
    format_amount,
    is_numeric,
    numeric_amount,
    parse_datetime,
    plain_decimal_text,
    url_hash,
)


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_datetime_accepts_unpadded_and_date_only(spark):
    got = one_col(spark, ["2024-1-5 1:2:3", "2024-01-05", "2025-09-15 10:11:12"], parse_datetime)
    assert got == [dt.datetime(2024, 1, 5, 1, 2, 3), dt.datetime(2024, 1, 5),
                   dt.datetime(2025, 9, 15, 10, 11, 12)]


def test_parse_datetime_gives_null_for_bad_text(spark):
    bad = ["junk", "", None, "2024-02-30 00:00:00", "2024-01-05 10:11:12xyz", "2025-09-31",
           "2025-09-25T17:52:10Z", "2025-09-24 10:35:03 +0300", "04.09.2025 00:03",
           "2025-09-12 05:42:50.360", "2025-09-05 24:00:00", "2025-09-05 10:60:00",
           "2025-09-05 10:11:60", "2025-09-05 1:2", " 2025-09-05", "2025-09-05  10:11:12", "n/a"]
    assert one_col(spark, bad, parse_datetime) == [None] * len(bad)


def test_parse_datetime_is_zone_independent(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 2025-03-09 02:30 does not exist in New York; zoneless parsing keeps it.
        assert one_col(spark, ["2025-3-9 2:30:00"], parse_datetime) == [dt.datetime(2025, 3, 9, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_numeric_amount_rules(spark):
    numeric = ["12", "1e3", ".5", "5.", "+5", " 7 ", "-21.50", "0.004", "1E-2"]
    assert one_col(spark, numeric, is_numeric) == [True] * len(numeric)
    assert one_col(spark, numeric, numeric_amount) == [12.0, 1000.0, 0.5, 5.0, 5.0, 7.0, -21.5,
                                                       0.004, 0.01]
    not_numeric = ["NaN", "Infinity", "1d", "0x1A", "1,5", "true", "", "12.5.1", "abc", "-", "."]
    assert one_col(spark, not_numeric, numeric_amount) == [None] * len(not_numeric)
    assert one_col(spark, [None], is_numeric) == [None]


def test_format_amount_whole_and_two_decimals(spark):
    values = ["200", "1234.5", "0.125", "199.999", "12345678", "1e3", "-50", "-0.125", "0.004"]
    got = one_col(spark, values, lambda c: format_amount(exact_amount(c)))
    assert got == ["200", "1234.50", "0.13", "200.00", "12345678", "1000", "-50", "-0.13", "0.00"]


def test_plain_decimal_text(spark):
    df = spark.createDataFrame([("350.5",), ("350",), ("-20",), ("0",), ("100.000100",)], "v string")
    got = [r[0] for r in df.select(plain_decimal_text(F.col("v").cast("decimal(38,6)"))).collect()]
    assert got == ["350.5", "350", "-20", "0", "100.0001"]


def test_url_hash_is_md5_of_utf8_bytes(spark):
    urls = ["/home", "/Home", " /home ", "/search?q=shoes", "", "/каталог", "/caf%C3%A9"]
    want = [hashlib.md5(u.encode("utf-8")).hexdigest() for u in urls]
    assert one_col(spark, urls, url_hash) == want


def test_clean_country_and_device(spark):
    assert one_col(spark, ["ua", " UA", "Ua", None, ""], clean_country) == ["UA", "UA", "UA", None, ""]
    assert one_col(spark, ["Mobile", "DESKTOP ", "", None, "\tsmart-tv "], clean_device) == [
        "mobile", "desktop", None, None, "smart-tv"]


def test_amounts_above_zero_of_any_size(spark):
    got = one_col(spark, ["1e-400", " +0.01 ", "0e5", "-3", "0.00", "1e400", "x", None], is_positive)
    assert got == [True, True, False, False, False, True, False, None]


def test_equals_ignore_case(spark):
    assert sorted(case_variants("ua")) == ["UA", "Ua", "uA", "ua"]
    got = one_col(spark, ["UA", "ua", "Ua", " UA", None, "UKR"], lambda c: equals_ignore_case(c, "UA"))
    assert got == [True, True, True, False, None, False]


def test_equals_ignore_case_of_long_and_rare_letters(spark):
    got = one_col(spark, ["\u212aZ", "kz", "KZ", "K"], lambda c: equals_ignore_case(c, "kz"))
    assert got == [True, True, True, False]
    got = one_col(spark, ["UKRAINE", "Ukraine", "Ukrainia"], lambda c: equals_ignore_case(c, "ukraine"))
    assert got == [True, True, False]


def test_equals_ignore_case_outside_ascii(spark):
    got = one_col(spark, ["STRASSE", "straße", "Straße"], lambda c: equals_ignore_case(c, "STRAßE"))
    assert got == [False, True, True]


def test_amounts_of_any_size_are_exact(spark):
    values = ["1e-13", "1.0000000000001", "1e27", "-0.004", "-0.005", "9.995", "199.999", "0.125",
              "0e9", ".5", "1e3", "12.50e1", "-1e-999999999999", "1" * 45 + ".25"]
    got = one_col(spark, values, lambda c: format_amount(exact_amount(c)))
    assert got == ["0.00", "1.00", "1" + "0" * 27, "0.00", "-0.01", "10.00", "200.00", "0.13",
                   "0", "0.50", "1000", "125", "0.00", "1" * 45 + ".25"]


def test_sums_keep_large_and_small_amounts(spark):
    from pageflow.plans import orders
    def paid(*amounts):
        return spark.createDataFrame([(i, "made up", a, "paid") for i, a in enumerate(amounts)],
                                     "id long, user_name string, amount string, status string")
    lines = [r.line for r in orders.render_report(paid("1e27", "0.25", "1e-13")).collect()]
    assert lines[2:] == ["Total paid: 1" + "0" * 27 + ".25", "Avg amount: " + "3" * 27 + ".42"]
    assert orders.order_summary(paid("1e27")).first()[2:] == (1e27, 1e27)
    assert orders.order_summary(paid("abc")).first()[2:] == (0.0, 0.0)
    assert str(orders.total_paid_unvalidated(paid("-5", "0.5", "-0.25")).first()[0]) == "-4.750000"
