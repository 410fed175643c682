"""Purchases, suppliers' overlap and billing against plain Python on small, made-up tables."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendlens import jobs, load_tables
from spendlens import schema as S
from spendlens.operators import billing, market, purchases, trends
from spendlens.plans.maintenance import write_payment_decisions, write_purchases, write_restored_totals
from spendlens.sources.tables import SpendTables
from tests.compare import assert_same, duck

CASES = [
    ("curated_purchases", purchases.CURATED_PURCHASES_SQL, ["line_id"]),
    ("supplier_consolidation", purchases.SUPPLIER_CONSOLIDATION_SQL, ["vendor"]),
    ("double_billed_invoices", billing.DOUBLE_BILLED_INVOICES_SQL, ["filename"]),
    ("month_close_restatement", billing.MONTH_CLOSE_RESTATEMENT_SQL, ["vendor", "month"]),
    ("spend_change_drivers", purchases.SPEND_CHANGE_DRIVERS_SQL, ["vendor", "year"]),
    ("pack_size_savings", purchases.PACK_SIZE_SAVINGS_SQL, ["vendor", "product", "measure", "pack_size"]),
    ("restored_invoice_totals", billing.RESTORED_INVOICE_TOTALS_SQL, ["filename"]),
    ("payment_holds", billing.PAYMENT_HOLDS_SQL, ["filename"]),
    ("vendor_price_index", market.VENDOR_PRICE_INDEX_SQL, ["vendor", "month"]),
    ("category_spend_by_month", trends.CATEGORY_SPEND_BY_MONTH_SQL, ["category", "month"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, key):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), sql, key)


@pytest.fixture(scope="module")
def rows():
    """Invoices with repeated extractions, spellings, odd dates and near-equal bills; their lines and fixes."""
    rng = random.Random(8)
    vendors = ["Acme Foods", "ACME FOODS", " acme  foods", "Bolt", "bolt ", "Crumb", " ", "", None]
    dates = [f"2024-0{m}-{d:02}" for m in (1, 2, 3) for d in (1, 3, 8, 12, 28)] + ["", None, "2024-13-01", "2024-02-03 08:00:00"]
    invoices = []
    for f in range(160):
        vendor, date, amount = rng.choice(vendors), rng.choice(dates), rng.choice([D(5), D(9), D(0), None])
        for _ in range(rng.choice([1, 1, 2, 3])):
            at = dt.datetime(2024, rng.randint(1, 5), rng.choice([5, 6, 7]), rng.choice([0, 12]))
            if rng.random() < 0.3:
                vendor, date = rng.choice(vendors), rng.choice(dates)
            invoices.append((f"f{f}", vendor, date, amount, at))
    invoices += invoices[:20]
    products = ["Rye Flour", "RYE FLOUR", "0 1.00 77 OAT MILK", "napkins", "coffee beans", "", None, "0 1.00 99"]
    categories = ["Dry", "dry", " dry", "General", "GENERAL ", "", None, "Linen"]
    lines = []
    for i in range(500):
        price, quantity = rng.choice([D("2.50"), D(3), D(4), D(0), None]), rng.choice([D(1), D("1.5"), D(-1), None])
        lines.append((i, f"f{rng.randrange(170)}", rng.choice(products), rng.choice(categories), quantity, price, D(1)))
    # Corrections made up for the test, some of them without text or a line.
    fixes = [
        (i, rng.randrange(520), rng.choice(["Rye Flour", "Tea", "", None]), "reviewer_001", dt.datetime(2024, 1, rng.randint(1, 3)))
        for i in range(80)
    ]
    return invoices, lines, fixes


@pytest.fixture(scope="module")
def t(spark, rows):
    schemas = (S.INVOICES, S.LINE_ITEMS, S.DESCRIPTION_FIXES)
    return SpendTables.from_frames(*(spark.createDataFrame(r, s) for r, s in zip(rows, schemas)))


def _date(text):
    try:
        return dt.date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


def _current(invoices):
    """The newest extraction of each file; the smallest of equally new ones."""
    low = lambda v: (v is not None, v) if v is not None else (False,)
    out = {}
    for r in sorted(invoices, key=lambda r: tuple(map(low, r[1:4]))):
        if r[0] not in out or r[4] > out[r[0]][4]:
            out[r[0]] = r
    return out


def _tidy(text):
    return " ".join((text or "").split())


def _usual(texts):
    counts = Counter(_tidy(t) for t in texts)
    best = {}
    for s in sorted(counts, key=lambda s: (-counts[s], s)):
        best.setdefault(s.lower(), s)
    return best


def test_purchases_are_settled_line_by_line(spark, t, rows, tmp_path):
    invoices, lines, fixes = rows
    current = _current(invoices)
    vendors, categories = _usual(r[1] for r in current.values()), _usual(r[3] for r in lines)
    got = {r.line_id: r for r in write_purchases(t, str(tmp_path / "out")).collect()}
    reasons = {r.line_id: r.status for r in spark.read.parquet(f"{tmp_path}/out/lines").collect()}
    assert len(reasons) == len(lines)
    fixed = {}
    for f in sorted(fixes, key=lambda f: (f[4], f[0])):
        if f[2]:
            fixed[f[1]] = f[2]
    names = {"RYE FLOUR": "RYE FLOUR", "0 1.00 77 OAT MILK": "OAT MILK", "0 1.00 99": "0 1.00 99", "": "Unknown Product"}
    for line in lines:
        invoice = current.get(line[1])
        vendor = invoice and _tidy(invoice[1])
        why = "no_invoice" if not invoice else "blank_vendor" if not vendor else None if _date(invoice[2]) else "invalid_date"
        assert reasons[line[0]] == (why or "usable")
        if why:
            assert line[0] not in got
            continue
        r, text = got[line[0]], fixed.get(line[0], line[2]) or ""
        category = categories[_tidy(line[3]).lower()]
        assert (r.vendor, r.invoice_date) == (vendors[vendor.lower()], _date(invoice[2]))
        assert r.product == names.get(text, text)
        assert r.category == (category if category.lower() not in ("", "general") else None)
        assert (r.quantity, r.unit_price) == line[4:6]
    unusable = {f[0] for f in fixes if not f[2] or f[1] >= len(lines)}
    assert {r.fix_id for r in spark.read.parquet(f"{tmp_path}/out/quarantined_fixes").collect()} == unusable


@pytest.mark.parametrize("sellers_per_part", [500, 1])
def test_consolidation_compares_all_suppliers(t, sellers_per_part):
    frame = purchases.curated_purchases(t)
    prices, bought = defaultdict(list), defaultdict(list)
    for r in frame.collect():
        if (r.quantity or 0) > 0 and (r.unit_price or 0) > 0 and r.product not in ("Unknown Product", "Product"):
            prices[r.vendor, r.product.lower()].append(r.unit_price)
            bought[r.vendor].append((r.product.lower(), r.quantity, r.quantity * r.unit_price))
    median = {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in prices.items()}
    got = {r.vendor: r for r in purchases.supplier_consolidation(frame, sellers_per_part).collect()}
    assert set(got) == set(bought) and len(got) > 2
    for vendor, lines in bought.items():
        options = []
        for other in set(bought) - {vendor}:
            shared = [(q * median[other, p], s) for p, q, s in lines if (other, p) in median]
            if shared:
                options.append((-sum(s for _, s in shared), sum(c for c, _ in shared), other))
        covered, cost, other = min(options)
        r = got[vendor]
        assert (r.alternative_vendor, r.covered_spend, r.alternative_cost) == (other, float(-covered), float(cost))
        assert r.savings == float(-covered - cost)
        assert r.coverage_pct == pytest.approx(float(-covered) / float(sum(s for *_, s in lines)) * 100)


def test_a_supplier_nobody_can_replace(spark):
    day = dt.date(2024, 1, 1)
    lines = [(1, "Acme", day, "tea", D(2), D(3)), (2, "Bolt", day, "rye", D(1), D(1))]
    frame = spark.createDataFrame(
        lines, "line_id long, vendor string, invoice_date date, product string, quantity decimal(18,4), unit_price decimal(18,4)"
    )
    rows = {tuple(r) for r in purchases.supplier_consolidation(frame).collect()}
    assert rows == {("Acme", 6.0, None, 0.0, 0.0, None, None), ("Bolt", 1.0, None, 0.0, 0.0, None, None)}
    assert purchases.supplier_consolidation(frame.where("false")).count() == 0


@pytest.mark.parametrize("max_days", [7, 40])
def test_double_billing_compares_neighbours(t, rows, max_days):
    invoices, lines, _ = rows
    held = defaultdict(Counter)
    for r in lines:
        held[r[1]][r[2], r[4], r[5]] += 1
    groups = defaultdict(list)
    for r in _current(invoices).values():
        if (r[3] or 0) > 0 and _date(r[2]) and _tidy(r[1]):
            groups[_tidy(r[1]).lower(), r[3]].append((_date(r[2]), r[0]))
    want = {}
    for group in groups.values():
        group.sort()
        for (earlier, a), (date, b) in zip(group, group[1:]):
            if (date - earlier).days <= max_days:
                want[b] = (a, (date - earlier).days, bool(held[a]) and held[a] == held[b])
    got = {r.filename: (r.earlier_filename, r.days_apart, r.same_lines) for r in billing.double_billed_invoices(t, max_days).collect()}
    assert got == want and len(want) > 10


def test_same_lines_in_another_order(spark):
    pairs = spark.createDataFrame([("b", "a"), ("c", "a"), ("e", "d")], "filename string, earlier_filename string")
    lines = [("a", "x"), ("a", None), ("a", "x"), ("b", None), ("b", "x"), ("b", "x"), ("c", "x"), ("c", None), ("c", None)]
    frame = spark.createDataFrame([(i, f, d, None, D(1), None, None) for i, (f, d) in enumerate(lines)], S.LINE_ITEMS)
    assert [r.filename for r in billing.files_with_same_lines(pairs, frame).collect()] == ["b"]


def test_restatement_replays_each_close(t, rows):
    invoices = rows[0]
    months = {d.replace(day=1) for r in invoices if (d := _date(r[2]))}
    place = lambda r: (r[1], _date(r[2]).replace(day=1)) if r[1] and _date(r[2]) else None
    states = defaultdict(lambda: ({}, {}))
    for month in months:
        close = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 6)
        for r in _current([r for r in invoices if r[4] < close]).values():
            if place(r) and place(r)[1] == month:
                states[place(r)][0][r[0]] = r[3] or 0
    for r in _current(invoices).values():
        if place(r):
            states[place(r)][1][r[0]] = r[3] or 0
    want = {k: (sum(a.values()), sum(b.values()), len(set(b) - set(a))) for k, (a, b) in states.items()}
    got = {(r.vendor, r.month): (r.spend_at_close, r.spend_now, r.late_files) for r in billing.month_close_restatement(t).collect()}
    assert got == want
    assert any(a != b for a, b, _ in want.values())


def test_price_index_ignores_scale_and_steady_prices(spark):
    invoices, lines = [], []
    for i, (vendor, month, prices) in enumerate(
        [("Acme", 1, (2, 10)), ("Acme", 2, (8, 10)), ("Tenfold", 1, (20, 100)), ("Tenfold", 2, (80, 100)), ("Steady", 1, (3, 4)), ("Steady", 3, (3, 4))]
    ):
        invoices.append((f"f{i}", vendor, f"2024-0{month}-05", D(1), dt.datetime(2024, 1, 1)))
        lines += [(10 * i + k, f"f{i}", f"product {k}", None, D(1), D(p), D(p)) for k, p in enumerate(prices)]
    invoices.append(("once", "Acme", "2024-03-01", D(1), dt.datetime(2024, 1, 1)))
    lines.append((999, "once", "bought once", None, D(1), D(1), D(1)))
    t = SpendTables.from_frames(spark.createDataFrame(invoices, S.INVOICES), spark.createDataFrame(lines, S.LINE_ITEMS))
    got = {(r.vendor, r.month.month): (r.product_count, r.price_index) for r in market.vendor_price_index(t).collect()}
    # One of two products doubles twice, so the index goes from the fourth root of a quarter to that of four.
    for vendor in ("Acme", "Tenfold"):
        assert got[vendor, 1] == (2, pytest.approx(100 / 2**0.5)) and got[vendor, 2] == (2, pytest.approx(100 * 2**0.5))
    assert got["Steady", 1] == got["Steady", 3] == (2, pytest.approx(100)) and len(got) == 6


def test_category_months_add_up_to_the_breakdown(spark, sf001):
    per_month = jobs.category_spend_by_month(spark, sf001).groupBy("category").agg(F.sum("item_count"), F.sum("total_value"))
    per_vendor = jobs.category_breakdown(spark, sf001).groupBy("category").agg(F.sum("item_count"), F.sum("total_value"))
    undated = load_tables(spark, sf001).lines.where("vendor <> '' and category <> '' and (date is null or date = '')")
    undated = {r.category: r for r in undated.groupBy("category").agg(F.count("*").alias("n"), F.sum("total_price").alias("x")).collect()}
    want = {}
    for category, n, value in per_vendor.collect():
        less = undated.get(category)
        want[category] = (n - (less.n if less else 0), value - ((less.x if less else 0) or 0))
    got = {category: (n, value) for category, n, value in per_month.collect()}
    assert got == {k: v for k, v in want.items() if v[0]} and undated


def test_partners_are_chosen_greedily(spark):
    rng = random.Random(2)
    lines = [(f"V{rng.randrange(9)}", f"p{rng.randrange(12)}", D(rng.randint(1, 9)), D(rng.randint(1, 40)) / 4) for _ in range(150)]
    frame = spark.createDataFrame(lines, "vendor string, name string, quantity decimal(18,4), unit_price decimal(18,4)")
    prices = defaultdict(list)
    for vendor, name, _, price in lines:
        prices[vendor, name].append(price)
    median = {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in prices.items()}

    def cost(partners):
        offers = lambda name: [median[p, name] for p in partners if (p, name) in median]
        return sum(q * (min(offers(name)) if offers(name) else price) for _, name, q, price in lines)

    paid, partners, want = cost([]), [], []
    while len(partners) < 5:
        total, vendor = min((cost([*partners, v]), v) for v in {line[0] for line in lines} - set(partners))
        if total >= cost(partners):
            break
        partners.append(vendor)
        served = sum(q * price for _, name, q, price in lines if any((p, name) in median for p in partners))
        want.append((len(partners), vendor, float(total), float(paid - total), pytest.approx(float(served / paid * 100))))
    assert [tuple(r) for r in purchases.strategic_partners(frame).orderBy("rank").collect()] == want and want
    assert purchases.strategic_partners(frame.where("false")).count() == 0


def test_names_keep_their_size_and_lose_their_code(spark, t):
    texts = ["0 1.00 7730215 OAT  MILK 6 CT", "Olive Oil 12 oz", "0 10.00 318804", "0 1.00 77x Rye", "\u00a0tea "]
    lines = [(i, "f", text, None, D(1), D(1), D(1)) for i, text in enumerate(texts)]
    invoice = [("f", "Acme", "2024-01-01", D(5), dt.datetime(2024, 1, 1))]
    own = SpendTables.from_frames(
        spark.createDataFrame(invoice, S.INVOICES), spark.createDataFrame(lines, S.LINE_ITEMS), t.description_fixes.where("false")
    )
    names = {r.name for r in purchases.named_purchases(own).collect()}
    assert names == {"oat milk 6 ct", "olive oil 12 oz", "0 1.00 77x rye", "tea"}


def test_drivers_tell_prices_from_volumes(spark):
    schema = "vendor string, invoice_date date, name string, quantity decimal(18,4), unit_price decimal(18,4)"
    first, second = dt.date(2023, 5, 1), dt.date(2024, 5, 1)
    before = [("Acme", first, "tea", D(2), D(3)), ("Acme", first, "rye", D(4), D(1)), ("Acme", first, "salt", D(1), D(5))]

    def drivers(quantity, price):
        after = [("Acme", second, n, q * quantity, p * price) for _, _, n, q, p in before[:2]] + [("Acme", second, "oil", D(1), D(9))]
        return purchases.spend_change_drivers(spark.createDataFrame(before + after, schema)).collect()

    for quantity, price in ((1, 1), (2, 1), (1, 2)):
        (row,) = drivers(quantity, price)
        assert (row.year, row.previous_spend, row.dropped_spend, row.new_spend) == (2024, 15, 5, 9)
        assert (row.price_index, row.volume_index) == (pytest.approx(100 * price), pytest.approx(100 * quantity))


def test_restored_totals_fill_only_gaps(spark, t, rows, tmp_path):
    write_restored_totals(t, f"{tmp_path}/invoices")
    written = {r.filename: r for r in spark.read.parquet(f"{tmp_path}/invoices").collect()}
    held = defaultdict(list)
    for r in rows[1]:
        held[r[1]].append(r[6] if r[6] is not None else None if None in r[4:6] else r[4] * r[5])
    current = _current(rows[0])
    assert set(written) == set(current)
    for name, r in written.items():
        stated, amounts = current[name][3], held[name]
        gap = stated is None and bool(amounts) and None not in amounts
        assert r.restored == gap and r.total_amount == (sum(amounts) if gap else stated)


def test_every_invoice_is_paid_or_held(spark, t, rows, tmp_path):
    held = {r.filename: r.reasons for r in write_payment_decisions(t, f"{tmp_path}/invoices").collect()}
    every = spark.read.parquet(f"{tmp_path}/invoices")
    assert sorted(r.filename for r in every.collect()) == sorted(_current(rows[0]))
    assert {r.filename for r in every.where("held = 'true'").collect()} == set(held)
    assert all(r == sorted(set(r)) and r for r in held.values())
    assert {"double_billed", "no_lines", "overstated", "missing_amount"} <= {x for r in held.values() for x in r}


def test_pack_sizes_are_compared_in_one_unit(spark):
    lines = [
        ("Acme", "olive oil 16 oz", D(2), D(3)), ("Acme", "olive oil 1 lb", D(1), D(6)), ("Acme", "olive oil 10 kg", D(1), D(20)),
        ("Acme", "olive oil 500 ml", D(1), D(9)), ("Acme", "napkins 100 ct", D(1), D(1)), ("Acme", "milk 4/1 gal", D(1), D(1)),
        ("Acme", "12 oz", D(1), D(1)), ("Acme", "salt 0 lb", D(1), D(1)), ("Bolt", "olive oil 1 kg", D(1), D(5)),
    ]
    frame = spark.createDataFrame(lines, "vendor string, name string, quantity decimal(18,4), unit_price decimal(18,4)")
    pound, ten = purchases.pack_size_savings(frame).orderBy("pack_size").collect()
    assert (pound.product, pound.measure, pound.pack_size, ten.pack_size) == ("olive oil", "weight", D("0.453592"), 10)
    assert (pound.spend, pound.amount) == (12, pytest.approx(3 * 0.453592))
    assert pound.best_pack_cost == pytest.approx(3 * 0.453592 * 2) and ten.best_pack_cost == ten.spend == 20


def test_lines_without_a_correction_stay_where_they_are(spark):
    ids = spark.range(0, 2000, 1, 4).select(F.when(F.col("id") != 7, F.col("id")).alias("line_id"))
    lines = ids.withColumn("description", F.lit("Tea")).withColumn("place", F.spark_partition_id())
    # Corrections made up for the test: a later one for the same line, one without text, one without a line.
    texts = [(3, "Rye"), (3, "Oats"), (4, ""), (9999, "Salt")]
    at = dt.datetime(2024, 1, 1)
    fixes = spark.createDataFrame([(i, *f, "reviewer_001", at) for i, f in enumerate(texts)], S.DESCRIPTION_FIXES)
    found = purchases.corrected_lines(lines, fixes)
    rows = found.withColumn("now", F.spark_partition_id()).collect()
    assert Counter(r.line_id for r in rows) == Counter([None, *range(7), *range(8, 2000)])
    assert {r.line_id: r.description for r in rows if r.description != "Tea"} == {3: "Oats"}
    assert sum(r.place == r.now for r in rows) > 1500
