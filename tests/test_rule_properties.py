"""Generated cases for the money rules against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from fanledger.functions.rules import revenue_band, with_tax

amounts = st.decimals(min_value=Decimal("-99999.99"), max_value=Decimal("99999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(amounts, min_size=50, max_size=200))
def test_tax_and_band_match_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "amount decimal(10,2)")
    tax, total = with_tax("amount")
    rows = df.select("amount", tax.alias("tax"), total.alias("total"), revenue_band("amount").alias("band")).collect()
    for r in rows:
        want_tax = (r.amount * Decimal("0.16")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.tax == want_tax and r.total == r.amount + want_tax
        want_band = "Diamante" if r.amount > 1000 else "Oro" if r.amount >= 500 else "Plata"
        assert r.band == want_band
