"""The exact ratio helper rounds half away from zero like exact arithmetic."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from closeloop.functions import numeric as N
from closeloop.plans import rollups


def round_fraction(q: Fraction, places: int) -> Decimal:
    """Brute force: exact rational rounded half away from zero."""
    scaled = abs(q) * 10**places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if q < 0 else 1
    return Decimal(sign * whole).scaleb(-places)


money = st.decimals(min_value=-10**9, max_value=10**9, places=6, allow_nan=False, allow_infinity=False)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=40), st.sampled_from([0, 1, 2]))
def test_ratio_matches_exact_rounding(spark, pairs, places):
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(28,6), d decimal(28,6)")
    got = [r[0] for r in df.select(N.ratio("n", "d", places, factor=100)).collect()]
    want = [None if d == 0 else round_fraction(Fraction(n) * 100 / Fraction(d), places) for n, d in pairs]
    assert got == want


def test_ratio_ties_round_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (1, 3), (2, 3), (0, 7), (4, 0), (None, 2), (3, None)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(N.ratio("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.01"), Decimal("-0.01"),
                   Decimal("0.33"), Decimal("0.67"), Decimal("0.00"), None, None, None]


def test_unit_conversions(spark):
    df = spark.createDataFrame([(1, 1), (90, 12345), (None, None), (-7, -1)], "m long, c long")
    got = df.select(N.minutes_to_hours("m"), N.cents_to_dollars("c")).collect()
    assert tuple(got[0]) == (Decimal("0.016667"), Decimal("0.01"))
    assert tuple(got[1]) == (Decimal("1.500000"), Decimal("123.45"))
    assert tuple(got[2]) == (None, None)
    assert tuple(got[3]) == (Decimal("-0.116667"), Decimal("-0.01"))


minutes = st.one_of(st.none(), st.integers(min_value=-10**7, max_value=10**7))
cents = st.one_of(st.none(), st.integers(min_value=-10**7, max_value=10**7))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(minutes, cents), min_size=1, max_size=60))
def test_minute_sums_equal_sums_of_rounded_hours(spark, rows):
    """Hours and priced hours summed from integer minutes and fix terms equal
    the sums of per-entry rounded decimal hours (and hours times dollars)."""
    df = spark.createDataFrame(rows, "m long, c long").select(
        "m", "c", N.hour_rounding_fix("m").alias("fix"),
        N.minutes_to_hours("m").alias("h"), N.cents_to_dollars("c").alias("d"),
    )
    got = df.agg(
        N.hours_from_minute_sums(F.sum("m"), F.sum("fix")).alias("hours"),
        N.dollars_from_minute_cent_sums(F.sum(F.col("m") * F.col("c")),
                                        F.sum(F.col("fix") * F.col("c"))).alias("money"),
    ).first()
    hours = [round_fraction(Fraction(m, 60), 6) for m, _ in rows if m is not None]
    money = [h * Decimal(c).scaleb(-2) for (m, c), h in
             zip([r for r in rows if r[0] is not None], hours) if c is not None]
    assert got["hours"] == (sum(hours) if hours else None)
    assert got["money"] == (sum(money) if money else None)


def test_large_and_repeating_means(spark):
    rows = [(1, Decimal(1_400_000_000)), (1, Decimal(1_600_000_000)), (2, Decimal(1)), (2, Decimal(1)), (2, Decimal(2)), (3, None)]
    deals = spark.createDataFrame([(a, x, True, True, "o") for a, x in rows], "account_id int, amount decimal(18,2), is_won boolean, is_closed boolean, owner string")
    found = {r.account_id: r.avg_won_deal_size for r in rollups.account_deal_stats(deals).collect()}
    assert found == {1: 1_500_000_000.0, 2: 4 / 3, 3: None}
    means = {r[0]: r[1] for r in deals.groupBy("account_id").agg(N.unrounded_mean("amount")).collect()}
    assert means == found


def test_ratio_too_large_for_its_type_raises(spark):
    with pytest.raises(Exception, match="out of range"):
        spark.range(1).select(N.ratio(F.lit(Decimal(1_500_000_000)), F.lit(Decimal(1)), 10)).collect()
