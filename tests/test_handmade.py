"""Small tables built here, with odd rows, and values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens import schema as S
from spendlens.functions.names import clean_product_name
from spendlens.operators import market, portfolio, pricing, quality, trends, vendors
from spendlens.sources.tables import SchemaError, SpendTables, load_tables

TS = dt.datetime(2024, 1, 1, 0, 0, 0)

# Invoices and lines made up for the test, with blank, malformed and repeated rows.

INVOICES = [
    ("a1.pdf", "Acme", "2023-01-01", D("100.00"), TS),
    ("a2.pdf", "Acme", "2023-01-02", D("200.00"), TS),
    ("a2.pdf", "Acme", "2023-01-02", D("200.00"), TS),
    ("a3.pdf", "Acme", "2023-07-15", D("1500.00"), TS),
    ("a4.pdf", "Acme", "", D("50.00"), TS),
    ("b1.pdf", "Bolt", "2023-12-31", D("300.00"), TS),
    ("b2.pdf", "Bolt", "03/04/2023", D("200.00"), TS),
    ("b3.pdf", "Bolt", "2024-12-31", None, TS),
    ("x1.pdf", "", "2023-05-05", D("10.00"), TS),
    ("x2.pdf", None, None, D("10.00"), TS),
]
LINES = [
    (1, "a1.pdf", "coffee beans", "Beverage", D(2), D("10.00"), D("20.00")),
    (2, "a3.pdf", "coffee beans", "Beverage", D(10), D("20.00"), D("200.00")),
    (3, "b1.pdf", "coffee beans", "Beverage", D(1), D("9.00"), D("9.00")),
    (4, "a2.pdf", "0 1.00 77 RYE FLOUR", "Dry", D(1), D("8.00"), D("8.00")),
    (5, "a3.pdf", "0 10.00 4242", None, D(10), D("30.00"), D("300.00")),
    (6, "b1.pdf", "", "", D(1), D("0.00"), D("0.00")),
    (7, "zz.pdf", "napkins", "Linen", D(1), D("5.00"), D("5.00")),
]


@pytest.fixture(scope="module")
def t(spark):
    return SpendTables.from_frames(
        spark.createDataFrame(INVOICES, S.INVOICES), spark.createDataFrame(LINES, S.LINE_ITEMS)
    )


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_vendor_list_and_overview(t):
    assert sorted(r.vendor for r in vendors.vendor_list(t).collect()) == ["Acme", "Bolt"]
    acme = by(vendors.vendor_overview(t), "vendor")["Acme"]
    assert acme.invoice_count == 4 and acme.total_spending == D("2050")
    assert acme.avg_invoice_value == pytest.approx(410)
    assert (acme.first_order, acme.last_order) == (dt.date(2023, 1, 1), dt.date(2023, 7, 15))
    assert acme.line_item_count == 5


def test_duplicates(t):
    rows = vendors.duplicate_invoices(t).collect()
    assert [(r.vendor, r.filename, r.total_amount, r.duplicate_count) for r in rows] == [
        ("Acme", "a2.pdf", D("200"), 2)
    ]


def test_vendor_summary_and_kpis(t):
    s = by(portfolio.vendor_summary(t), "vendor")
    assert (s["Acme"].invoice_count, s["Acme"].total_spending, s["Acme"].percentage) == (3, D("2000"), 80.0)
    assert s["Acme"].avg_invoice_value == pytest.approx(500)
    assert (s["Bolt"].invoice_count, s["Bolt"].total_spending, s["Bolt"].percentage) == (3, D("500"), 20.0)
    k = portfolio.portfolio_kpis(t).first()
    assert (k.total_spending, k.total_invoices, k.active_vendors) == (D("2500"), 6, 2)
    assert k.avg_per_invoice == pytest.approx(416.6667, rel=1e-4)


def test_weeks_and_seasons(t):
    w = {r.week_label: r.total_spending for r in trends.vendor_weekly(t, ["Acme"]).collect()}
    assert w == {"2023 W00": D("100"), "2023 W01": D("400"), "2023 W28": D("1500")}
    s = {r.season: (r.invoice_count, r.total_spending) for r in trends.vendor_seasonal(t, ["Bolt"]).collect()}
    assert s == {"Winter": (2, D("300")), "Unknown": (1, D("200"))}
    weeks = {r.week_label for r in trends.vendor_weekly(t, ["Bolt"]).collect()}
    assert "2024 W53" in weeks


def test_volatility(t):
    v = by(trends.spending_volatility(t), "vendor")["Acme"]
    assert v.cv == pytest.approx(0.7071, rel=1e-3) and v.volatility == "HIGH"


def test_product_pricing(t):
    p = {r.raw_description: r for r in pricing.product_pricing(t, ["Acme"]).collect()}
    coffee = p["coffee beans"]
    assert (coffee.purchase_count, coffee.price_variability_pct, coffee.total_value) == (2, 66.7, D("220"))
    assert coffee.potential_savings == 44.02 and coffee.risk_level == "HIGH"
    rye = p["0 1.00 77 RYE FLOUR"]
    assert (rye.product, rye.purchase_count, rye.price_variability_pct, rye.total_value, rye.risk_level) == (
        "RYE FLOUR", 2, 0.0, D("16"), "LOW")


def test_cross_vendor_and_switching(t):
    cv = market.cross_vendor_variability(t).collect()
    assert len(cv) == 1
    c = cv[0]
    assert (c.product, c.vendor_count, c.avg_price, c.price_range) == ("coffee beans", 2, 13.0, D("11"))
    assert c.variability_pct == pytest.approx(84.615, rel=1e-4) and c.label == "HIGH"
    assert c.annual_savings_potential == D("1320")
    assert c.vendor_prices == "Acme ($10.00),Acme ($20.00),Bolt ($9.00)"
    rec = market.switching_recommendations(t).collect()
    assert len(rec) == 1
    r = rec[0]
    assert (r.current_vendor, r.current_price, r.alternative_vendor, r.alternative_price) == (
        "Acme", D("20"), "Bolt", D("9"))
    assert r.price_premium_pct == pytest.approx(53.846, rel=1e-4)
    assert (r.potential_savings, r.annual_savings, r.priority) == (D("11"), D("528"), "HIGH")
    assert (r.example_kind, r.example_amount) == ("month", D("550"))


def test_switching_matches_brute_force(spark, sf001):
    """The two-cheapest join equals pairing every row with every other vendor."""
    tables = load_tables(spark, sf001)
    pp = market.price_premium(tables).collect()
    same = {}
    for b in pp:
        same.setdefault(b.description, []).append(b)
    best = {}
    for a in pp:
        if a.price_premium_pct <= 15:
            continue
        alts = [(b.unit_price, b.vendor) for b in same[a.description] if b.vendor != a.vendor]
        if alts:
            best[(a.description, a.category, a.vendor, a.unit_price)] = min(alts)
    got = {
        (r.description, r.category, r.current_vendor, r.current_price): (r.alternative_price, r.alternative_vendor)
        for r in market.switching_recommendations(tables).collect()
    }
    assert got == best and got


def test_repair_is_idempotent(spark, t):
    once = quality.repair_descriptions(t, ["Acme"])
    rows = {r.line_id: r for r in once.collect()}
    assert len(rows) == 7
    assert rows[5].description == "Standard Food & Supplies (Qty: 10.0)" and rows[5].repaired
    assert sum(r.repaired for r in rows.values()) == 1
    again = SpendTables(t.invoices, once.drop("repaired"))
    assert quality.repair_descriptions(again, ["Acme"]).where("repaired").count() == 0


# Cases for the name cleaner: input, expected name.
NAME_CASES = [
    (None, "Unknown Product"),
    ("", "Unknown Product"),
    ("   ", "Product"),
    ("0 1.00 3120457 OAT MILK 6 CT", "OAT MILK 6 CT"),
    ("0 10.00 618203", "0 10.00 618203"),
    (" 0  10.00  618203 ", "0  10.00  618203"),
    ("0 1.00 123 AB", "0 1.00 123 AB"),
    ("0 1.00 123X AB", "123X"),
    ("0 1.00 123 A B", "A B"),
    ("Olive Oil 12 oz 3.5", "Olive Oil"),
    ("12  oz", "12 oz"),
    ("\tFlour\n50lb ", "Flour 50lb"),
    ("Eggs $3.50 1,000", "Eggs $3.50 1,000"),
    ("Rye Flour 25", "Rye Flour"),
    ("Crème Fraîche", "Crème Fraîche"),
    ("１２３ Jalapeño", "Jalapeño"),
]


def _python_clean(s):
    """The cleaning rules written plainly in Python, for comparison."""
    import re

    if s is None or s == "":
        return "Unknown Product"
    t = s.strip()
    toks = t.split()
    if re.match(r"^\d+\s+\d+\.\d+\s+\d+", t):
        if len(toks) >= 4:
            tail = " ".join(toks[3:])
            if len(tail) > 2:
                return tail
        elif len(toks) == 3:
            return t
    words = [w for w in toks if len(w) > 2 and not re.fullmatch(r"\d+", w) and not re.fullmatch(r"\d+\.\d+", w)]
    if words:
        return " ".join(words)
    c = " ".join(t.split())
    return c or "Product"


def test_clean_names(spark):
    df = spark.createDataFrame([(x,) for x, _ in NAME_CASES], "d string")
    got = [r.p for r in df.select(clean_product_name(F.col("d")).alias("p")).collect()]
    assert got == [want for _, want in NAME_CASES]
    assert got == [_python_clean(x) for x, _ in NAME_CASES]


def test_clean_names_match_python_on_real_text(spark, sf001):
    li = spark.read.parquet(f"{sf001}/line_items.parquet").select("description")
    rows = li.select("description", clean_product_name(F.col("description")).alias("p")).collect()
    bad = [(r.description, r.p) for r in rows if r.p != _python_clean(r.description)]
    assert not bad[:5]


def _spend(spark, amounts):
    """Tables with one dated invoice per supplier, named V0, V1 and so on."""
    inv = [(f"f{i}.pdf", f"V{i}", "2024-01-01", D(a), TS) for i, a in enumerate(amounts)]
    return SpendTables.from_frames(spark.createDataFrame(inv, S.INVOICES), spark.createDataFrame([], S.LINE_ITEMS))


def test_shares_round_ties_to_even(spark):
    # One, three and twelve sixteenths of the total: 6.25, 18.75 and 75 percent.
    tt = _spend(spark, [520, 1560, 6240])
    assert {r.vendor: r.percentage for r in portfolio.vendor_summary(tt).collect()} == {"V0": 6.2, "V1": 18.8, "V2": 75.0}


def test_rules_fire_beyond_their_limits_only(spark):
    # Two fifths of the spend, five suppliers and ten thousand dollars are still allowed.
    at_limit, beyond = _spend(spark, [4000, 3000, 1000, 1000, 1000]), _spend(spark, [4100, 3000, 1000, 1000, 900, 1])
    assert not portfolio.concentration_risk(at_limit).first().concentrated
    assert portfolio.concentration_risk(beyond).first().concentrated
    assert portfolio.strategy_rules(at_limit).count() == 0
    assert {r.rule: r.metric for r in portfolio.strategy_rules(beyond).collect()} == {"consolidate": 6, "volume_leverage": 10001}
    assert {r.vendor for r in portfolio.negotiation_targets(at_limit).collect()} == {"V0", "V1"}


def test_short_results_come_sorted(spark, sf001):
    spend = [r.total_spending for r in jobs.vendor_summary(spark, sf001).collect()]
    known = [s for s in spend if s is not None]
    assert known == sorted(known, reverse=True) and spend[: len(known)] == known
    seasons = [(r.vendor, ["Winter", "Spring", "Summer", "Fall", "Unknown"].index(r.season)) for r in jobs.vendor_seasonal(spark, sf001).collect()]
    assert seasons == sorted(seasons)


def test_price_outliers_small(spark):
    lines = [(i, "f.pdf", "salt", "Dry", D(1), D(p), D(p)) for i, p in enumerate(["2", "2", "2", "3", "11", "0.3"])]
    lines.append((99, "f.pdf", "pepper", "Dry", D(1), D("5"), D("5")))
    tt = SpendTables.from_frames(spark.createDataFrame([], S.INVOICES), spark.createDataFrame(lines, S.LINE_ITEMS))
    got = {r.line_id: (r.median_price, r.ratio) for r in market.price_outliers(tt).collect()}
    assert got == {4: (D("2"), 5.5), 5: (D("2"), 0.15)}


def test_schema_errors(spark, tmp_path):
    bad = spark.createDataFrame([("a", 1.5)], "filename string, vendor double")
    bad.write.parquet(str(tmp_path / "invoices.parquet"))
    spark.createDataFrame([], S.LINE_ITEMS).write.parquet(str(tmp_path / "line_items.parquet"))
    with pytest.raises(SchemaError):
        load_tables(spark, str(tmp_path))


def test_load_tables_parses_dates(spark, t):
    d = {r.date: r.invoice_date for r in t.invoices.collect()}
    assert d["03/04/2023"] is None and d[""] is None and d["2023-12-31"] == dt.date(2023, 12, 31)
