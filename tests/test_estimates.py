"""Queries without an SQL statement, checked by brute force or held-out accuracy."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spendlens.functions.names import clean_product_name
from spendlens.operators import classify, components, forecast, sketches
from spendlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001, with_fixes=True)


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.001", with_fixes=True)


def test_distinct_estimate_within_bounds(tables):
    exact = {
        r.vendor: r.n
        for r in tables.lines.where("vendor <> '' AND description <> ''")
        .groupBy("vendor").agg(F.count_distinct("description").alias("n")).collect()
    }
    got = sketches.approx_distinct_products(tables).collect()
    assert {r.vendor for r in got} == set(exact)
    for r in got:
        n = exact[r.vendor]
        if n < 100:
            assert r.distinct_estimate == n
        else:
            assert abs(r.distinct_estimate - n) <= 0.05 * n


def test_quantiles_are_near_exact_ranks(tables):
    li = tables.line_items.where("description <> '' AND unit_price IS NOT NULL").select("description", "unit_price")
    groups = defaultdict(list)
    for r in li.collect():
        groups[r.description].append(r.unit_price)
    got = sketches.approx_price_quantiles(tables).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[r.description])
        n = len(vals)
        assert r.line_count == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_frequent_descriptions_brute_force(tables):
    rows = tables.line_items.select("description").collect()
    n = len(rows)
    counts = Counter(r.description for r in rows if r.description is not None)
    got = {r.description: r for r in sketches.frequent_descriptions(tables).collect()}
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.009 * n:
            assert d not in got
    for d, r in got.items():
        assert abs(r.est_count - counts[d]) <= 0.001 * n
        assert r.share == pytest.approx(r.est_count / n)


def test_connected_components_small_graph(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g"), ("x", "a")], "u string, v string"
    )
    got = {r.vertex: r.component for r in components.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "g": "a", "x": "a", "d": "d", "e": "d"}


def test_a_crowded_group_is_not_gathered_in_one_task(spark):
    rows = spark.range(0, 4000, 1, 4).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("key"))
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        found = components.with_group(rows, groups, "key", "n", crowd=100)
        got = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {(r.id, r.n, r.first) for r in got} == {(i, 1, i) if i % 10 == 0 else (i, 3600, 1) for i in range(4000)}
    assert len(got) == 4000 and len({r.task for r in got if r.key == -1}) == 4


def _norm(s):
    return " ".join(s.split()).lower()


def test_product_components_match_union_find(spark, small):
    got = {r.description: (r.component, r.component_size) for r in components.product_name_components(small).collect()}
    li = small.line_items.select(
        "line_id", "description", clean_product_name(F.col("description")).alias("clean")
    ).collect()
    nodes = sorted({r.description for r in li if r.description})
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_clean = defaultdict(list)
    by_norm = defaultdict(list)
    for r in li:
        if r.description:
            by_clean[_norm(r.clean)].append(r.description)
            by_norm[_norm(r.description)].append(r.description)
    for group in list(by_clean.values()) + list(by_norm.values()):
        for x in group[1:]:
            if _norm(x) in by_norm and group is by_norm.get(_norm(x)):
                pass
    for group in by_clean.values():
        for x in group[1:]:
            union(group[0], x)
    desc_of = {r.line_id: r.description for r in li}
    for f in small.description_fixes.collect():
        a = desc_of.get(f.line_id)
        if a and f.new_description:
            for b in by_norm.get(_norm(f.new_description), []):
                union(a, b)
    comp = defaultdict(list)
    for x in nodes:
        comp[find(x)].append(x)
    want = {x: (min(members), len(members)) for members in comp.values() for x in members}
    assert got == want


def test_classifier_held_out_accuracy(spark, tables):
    li = tables.line_items
    labelled = li.where(classify.is_labelled(F.col("category"))).withColumn(
        "label", classify.category_label(F.col("category"))
    )
    train, test = labelled.randomSplit([0.9, 0.1], seed=7)
    model = classify.train_category_model(train)
    test = test.where("description <> ''").where(~F.col("description").rlike(r"^[0-9]+ [0-9]+\.[0-9]+ [0-9]+\z"))
    pred = classify.predict_categories(model, test)
    acc = pred.select(F.avg((F.col("predicted_category") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.85


def test_classifier_output(spark, tables):
    out = classify.category_classifier(tables)
    n_unlabelled = tables.line_items.where(~classify.is_labelled(F.col("category"))).count()
    rows = out.collect()
    assert len(rows) == n_unlabelled
    assert all(0.0 <= r.score <= 1.0 and r.predicted_category for r in rows)


def test_forecast_beats_same_month_last_year(spark, tables):
    from spendlens.operators.trends import monthly_summary

    hist = monthly_summary(tables).select("vendor", "month", "total_spending")
    last = hist.groupBy("vendor").agg(F.max("month").alias("last"), F.count(F.lit(1)).alias("n"))
    eligible = last.where(F.col("n") >= 15)
    h = hist.join(eligible, "vendor")
    cut = F.add_months(F.col("last"), -3)
    train = h.where(F.col("month") <= cut).select("vendor", "month", "total_spending")
    fc = forecast.forecast_history(train, 3, 12)
    held = h.where(F.col("month") > cut).select("vendor", "month", "total_spending")
    pdf_fc = fc.toPandas()
    actual = {(r.vendor, r.month): float(r.total_spending) for r in h.collect()}
    errs_model, errs_naive = [], []
    for r in pdf_fc.itertuples():
        a = actual.get((r.vendor, r.month), 0.0)
        y, m = r.month.year, r.month.month
        import datetime as dt

        naive = actual.get((r.vendor, dt.date(y - 1, m, 1)), 0.0)
        errs_model.append(abs(r.forecast - a))
        errs_naive.append(abs(naive - a))
    assert held.count() > 0 and errs_model
    assert sum(errs_model) / len(errs_model) <= sum(errs_naive) / len(errs_naive)
