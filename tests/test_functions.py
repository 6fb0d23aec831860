"""Column functions against Python reference values, and distributed numbering properties."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from ledgerflow.functions import columns as C
from ledgerflow.functions.numbering import assign_positions


def exact_reserve(c: Decimal, b: Decimal, r: Decimal, a: Decimal) -> Decimal | None:
    """round(c / b * r - a, 2), halves away from zero, in exact fractions."""
    if b == 0:
        return None
    value = Fraction(c) / Fraction(b) * Fraction(r) - Fraction(a)
    cents = abs(value) * 100
    whole = int(cents)
    if cents - whole >= Fraction(1, 2):
        whole += 1
    signed = -whole if value < 0 else whole
    return (Decimal(signed) / 100).quantize(Decimal("0.01"))


def money(rng: random.Random, scale: int) -> Decimal:
    return Decimal(rng.randint(-scale, scale)) / 100


def test_reserve_amount_matches_exact_fractions(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(400):
        scale = rng.choice([10, 10_000, 10**8, 10**13])
        cases.append((money(rng, scale), money(rng, scale), money(rng, scale), money(rng, scale)))
    # Edge cases: zero revenue budget, exact half cents, and the cases where
    # decimal division would truncate or round twice.
    cases += [
        (Decimal("1.00"), Decimal("0.00"), Decimal("5.00"), Decimal("0.00")),
        (Decimal("1.00"), Decimal("2.00"), Decimal("0.01"), Decimal("0.00")),
        (Decimal("-1.00"), Decimal("2.00"), Decimal("0.01"), Decimal("0.00")),
        (Decimal("1.00"), Decimal("3.00"), Decimal("3000000.00"), Decimal("0.00")),
        (Decimal("1.00"), Decimal("100000.00"), Decimal("49999.99"), Decimal("0.00")),
        (Decimal("0.00"), Decimal("5.00"), Decimal("7.00"), Decimal("-3.21")),
    ]
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(cases)],
        "i int, c decimal(18,2), b decimal(18,2), r decimal(18,2), a decimal(18,2)",
    )
    got = {row["i"]: row["reserve"] for row in df.select("i", C.reserve_amount("c", "b", "r", "a").alias("reserve")).collect()}
    for i, row in enumerate(cases):
        assert got[i] == exact_reserve(*row), (row, got[i])


def test_number_text(spark):
    cases = {"500.00": "500", "0.50": ".5", "-0.50": "-.5", "-12.30": "-12.3", "0.00": "0", "12.34": "12.34",
             "-0.01": "-.01", "100.10": "100.1"}
    df = spark.createDataFrame([(Decimal(k),) for k in cases] + [(None,)], "v decimal(18,2)")
    got = {r["v"]: r["t"] for r in df.select("v", C.number_text("v").alias("t")).collect()}
    for k, v in cases.items():
        assert got[Decimal(k)] == v
    assert got[None] is None


def test_code_token_skips_empty_tokens(spark):
    df = spark.createDataFrame([("A||B",), ("NAE__01",), ("_X_Y",), ("",), (None,), ("ONE",)], "c string")
    got = {r["c"]: (r["t1"], r["t2"]) for r in df.select(
        "c", C.code_token("c", 1).alias("t1"), C.code_token("c", 2).alias("t2")).collect()}
    assert got["A||B"] == ("A", "B")
    assert got["NAE__01"] == ("NAE", "01")
    assert got["_X_Y"] == ("X", "Y")
    assert got[""] == (None, None)
    assert got[None] == (None, None)
    assert got["ONE"] == ("ONE", None)


def test_week_ending_is_the_sunday_on_or_after(spark):
    base = dt.datetime(2025, 3, 2, 14, 35, 9)  # a Sunday
    days = [base + dt.timedelta(days=k) for k in range(-3, 9)]
    df = spark.createDataFrame([(d,) for d in days], "d timestamp_ntz")
    for row in df.select("d", C.week_ending("d").alias("w")).collect():
        d, w = row["d"], row["w"]
        assert w.weekday() == 6 and w.time() == d.time()
        assert 0 <= (w - d).days <= 6


def test_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 6, 14, 35, 9),)], "d timestamp_ntz")
    row = df.select(C.period_label("d").alias("p"), C.report_date_label("d").alias("r")).first()
    assert (row["p"], row["r"]) == ("MAR-25", "06-MAR-2025")


def test_parse_amount(spark):
    cases = {
        " 12.345 ": (Decimal("12.35"), False), "-0.005": (Decimal("-0.01"), False), "7": (Decimal("7.00"), False),
        ".5": (Decimal("0.50"), False), "abc": (None, True), "1e3": (None, True), "1,000": (None, True),
        "": (None, True), "  ": (None, True), None: (Decimal("0.00"), False),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: (r["v"], r["bad"]) for r in df.select(
        "t", C.parse_amount("t").alias("v"), C.amount_malformed("t").alias("bad")).collect()}
    assert got == cases


def test_parse_date(spark):
    cases = {"06-MAR-25": dt.date(2025, 3, 6), " 6-mar-2025 ": dt.date(2025, 3, 6), "01-JAN-97": dt.date(2097, 1, 1), "29-FEB-24": dt.date(2024, 2, 29),
             "29-FEB-23": None, "31-APR-25": None, "00-MAR-25": None, "06-XYZ-25": None, "6/3/2025": None, "06-MAR-025": None,
             "06 -MAR-25": None, "": None, None: None}
    found = spark.createDataFrame([(k,) for k in cases], "t string").select("t", C.parse_date("t").alias("d")).collect()
    assert {r["t"]: r["d"] for r in found} == cases


def test_positions_follow_the_order_whatever_the_partitioning(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        hot = i % 3 != 0  # two thirds of the rows share one leading key
        rows.append(("HOT" if hot else rng.choice(["A", "B", None]), rng.choice([1, 2, None]), i))
    df = spark.createDataFrame(rows, "k string, j int, id long")
    expected = [r[2] for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2]))]
    for parts in (1, 7):
        got = assign_positions(df.repartition(parts), ["k", "j", "id"]).select("id", "position").collect()
        by_position = sorted(got, key=lambda r: r["position"])
        assert [r["position"] for r in by_position] == list(range(1, len(rows) + 1))
        assert [r["id"] for r in by_position] == expected


def test_positions_of_no_rows(spark):
    df = spark.createDataFrame([], "k string, id long")
    assert assign_positions(df, ["k", "id"]).count() == 0
    assert "position" in assign_positions(df, ["k", "id"]).columns


def test_rounding_is_half_away_from_zero():
    assert exact_reserve(Decimal("1"), Decimal("2"), Decimal("0.01"), Decimal("0")) == Decimal("0.01")
    assert Decimal("0.005").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) == Decimal("0.01")
    assert exact_reserve(Decimal("1"), Decimal("0"), Decimal("1"), Decimal("0")) is None


def test_report_date_parameters():
    from ledgerflow.functions.columns import parse_day_month_year

    assert parse_day_month_year("06-MAR-25") == dt.date(2025, 3, 6)
    assert parse_day_month_year("6-mar-2025") == dt.date(2025, 3, 6)
    assert parse_day_month_year("01-JAN-97") == dt.date(2097, 1, 1)
    assert parse_day_month_year("2024-02-29") == dt.date(2024, 2, 29)
    assert parse_day_month_year(dt.datetime(2025, 3, 6, 14, 35)) == dt.date(2025, 3, 6)
    assert parse_day_month_year(None) is None
    for bad in ("06-XYZ-25", "6/3/2025", ""):
        try:
            parse_day_month_year(bad)
        except ValueError:
            continue
        raise AssertionError(bad)
