"""Hand-worked pricing cases on a full-size tariff, both discount arithmetics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from callmeter import schemas
from callmeter.operators.pricing import price_usage

# Full-size tariff: five plans by NIT; bounds inclusive, None is open.
CONTRACTS = [(445470636, "A"), (198818316, "B"), (452680670, "C"), (28960112, "D"), (919341007, "E")]
NIT = {plan: nit for nit, plan in CONTRACTS}


def tiers(sql_path: bool):
    d_top = 22002 if sql_path else 22001
    return [("A", 0, None, D("300")), ("B", 0, None, D("600")),
            ("C", 0, 10000, D("250")), ("C", 10001, 20000, D("200")), ("C", 20002, None, D("170")),
            ("D", 0, 22000, D("250")), ("D", d_top, None, D("130")), ("E", 0, None, D("300"))]


BANDS = [("D", 6001, None, D("0.05")), ("E", 2500, 4500, D("0.05")), ("E", 4502, None, D("0.08"))]

# case, plan, s, u, amount basis, units basis, VAT and total of the amount basis
CASES = [
    ("G01", "A", 1000, 0, "300000.00", "300000.00", "57000.00", "357000.00"),
    ("G02", "A", 0, 10, "0.00", "0.00", "0.00", "0.00"),
    ("G03", "B", 1000, 9000, "600000.00", "600000.00", "114000.00", "714000.00"),
    ("G04", "C", 10000, 5000, "2500000.00", "2500000.00", "475000.00", "2975000.00"),
    ("G05", "C", 10001, 0, "2000200.00", "2000200.00", "380038.00", "2380238.00"),
    ("G06", "C", 20000, 0, "4000000.00", "4000000.00", "760000.00", "4760000.00"),
    ("G07", "C", 20001, 0, None, None, None, None),
    ("G08", "C", 20002, 0, "3400340.00", "3400340.00", "646064.60", "4046404.60"),
    ("G09", "D", 22000, 6000, "5500000.00", "5500000.00", "1045000.00", "6545000.00"),
    ("G10", "D", 22000, 6001, "5225000.00", "5498900.00", "992750.00", "6217750.00"),
    ("G11", "D", 22001, 0, "2860130.00", None, "543424.70", "3403554.70"),
    ("G12", "D", 22002, 0, "2860260.00", "2860260.00", "543449.40", "3403709.40"),
    ("G13", "D", 22002, 6001, "2717247.00", "2859159.90", "516276.93", "3233523.93"),
    ("G14", "D", 1, 6001, "237.50", "249.95", "45.13", "282.63"),
    ("G15", "E", 1000, 2499, "300000.00", "300000.00", "57000.00", "357000.00"),
    ("G16", "E", 1000, 2500, "285000.00", "299950.00", "54150.00", "339150.00"),
    ("G17", "E", 1000, 4500, "285000.00", "299950.00", "54150.00", "339150.00"),
    ("G18", "E", 1000, 4501, "300000.00", "300000.00", "57000.00", "357000.00"),
    ("G19", "E", 1000, 4502, "276000.00", "299920.00", "52440.00", "328440.00"),
    ("G20", None, 1000, 0, None, None, None, None),
]


def _price(spark, basis: str, sql_path: bool):
    usage = spark.createDataFrame(
        [(c, NIT.get(plan, 1), f"{c}@x.example", dt.date(2024, 7, 1), s, u)
         for c, plan, s, u, *_ in CASES],
        "commerce_name string, commerce_nit bigint, commerce_email string, billing_month date, "
        "successful_requests bigint, unsuccessful_requests bigint")
    contracts = spark.createDataFrame(CONTRACTS, schemas.CONTRACTS)
    t = spark.createDataFrame(tiers(sql_path), schemas.PRICE_TIERS)
    b = spark.createDataFrame(BANDS, schemas.DISCOUNT_BANDS)
    return {r.commerce_name: r for r in price_usage(usage, contracts, t, b, basis).collect()}


def dec(x):
    return None if x is None else D(x)


def test_amount_basis_golden_cases(spark):
    got = _price(spark, "amount", sql_path=False)
    for case, plan, s, u, amount, _, vat, total in CASES:
        r = got[case]
        assert (r.commission_amount, r.vat_amount, r.total_amount) == (dec(amount), dec(vat), dec(total)), case
        assert r.total_amount is None or r.total_amount - r.vat_amount == r.commission_amount


def test_units_basis_golden_cases(spark):
    got = _price(spark, "units", sql_path=True)
    for case, plan, s, u, _, units, *_ in CASES:
        assert got[case].commission_amount == dec(units), case


def test_pricing_status(spark):
    got = _price(spark, "amount", sql_path=False)
    assert got["G07"].pricing_status == "tier_gap" and got["G07"].discount_rate == D("0")
    assert got["G20"].pricing_status == "no_contract" and got["G20"].discount_rate is None
    assert got["G20"].plan_id is None and got["G20"].unit_price is None
    assert all(got[c].pricing_status == "priced" for c, *_ in CASES if c not in ("G07", "G20"))


def test_money_types(spark):
    got = _price(spark, "amount", sql_path=False)
    r = got["G14"]
    assert r.vat_amount == D("45.13")
    usage = spark.createDataFrame([("x", 1, "e", dt.date(2024, 7, 1), 1, 0)],
                                  "commerce_name string, commerce_nit bigint, commerce_email string, "
                                  "billing_month date, successful_requests bigint, unsuccessful_requests bigint")
    priced = price_usage(usage, spark.createDataFrame([(1, "A")], schemas.CONTRACTS),
                         spark.createDataFrame(tiers(False), schemas.PRICE_TIERS),
                         spark.createDataFrame(BANDS, schemas.DISCOUNT_BANDS))
    types = {f.name: f.dataType for f in priced.schema.fields}
    assert types["commission_amount"] == schemas.MONEY
    assert types["vat_amount"] == schemas.MONEY
    assert types["total_amount"] == schemas.MONEY
    assert types["discount_rate"] == schemas.RATE


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C", "D", "E", None]),
                          st.integers(0, 30000), st.integers(0, 8000)), min_size=1, max_size=40))
def test_pricing_properties(spark, rows):
    usage = spark.createDataFrame(
        [(f"n{i}", NIT.get(plan, 1), None, dt.date(2024, 7, 1), s, u) for i, (plan, s, u) in enumerate(rows)],
        "commerce_name string, commerce_nit bigint, commerce_email string, billing_month date, "
        "successful_requests bigint, unsuccessful_requests bigint")
    contracts = spark.createDataFrame(CONTRACTS, schemas.CONTRACTS)
    t = spark.createDataFrame(tiers(False), schemas.PRICE_TIERS)
    b = spark.createDataFrame(BANDS, schemas.DISCOUNT_BANDS)
    one = price_usage(usage.repartition(1), contracts, t, b).collect()
    many = price_usage(usage.repartition(7), contracts, t, b).collect()
    assert len(one) == len(rows)
    assert sorted(one, key=repr) == sorted(many, key=repr)
    for r in one:
        if r.commission_amount is not None:
            assert r.total_amount - r.vat_amount == r.commission_amount
            assert r.vat_amount == (r.commission_amount * D("0.19")).quantize(D("0.01"), "ROUND_HALF_UP")
