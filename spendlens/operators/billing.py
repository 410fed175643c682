"""Auditing invoices: double billing, missing totals, payment holds, and month-end restatements."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.expr import month_start, nonblank, parse_invoice_date
from spendlens.functions.names import normalize_name
from spendlens.operators.market import PRICE_OUTLIERS_SQL, lines_at_odd_prices
from spendlens.operators.merges import INVOICE_UPSERT_SQL, latest_invoices
from spendlens.operators.quality import VALIDATE_INVOICES_SQL, invoice_issues
from spendlens.sources.tables import SpendTables


def close_predecessors(invoices: DataFrame, max_days: int = 7) -> DataFrame:
    """Each invoice whose predecessor in its group is at most ``max_days`` older.

    ``invoices`` has ``filename``, ``invoice_date`` and ``group``; a group is ordered by
    date, then file name. Groups are cut into periods, and each period also sees the last
    invoice of the one before, so a flat fee billed for years never fills one task.
    """
    length = max(28, max_days)
    dated = invoices.withColumn("_period", F.floor(F.unix_date("invoice_date") / length))
    last = F.max(F.struct("invoice_date", "filename")).alias("_last")
    guests = dated.groupBy("group", "_period").agg(last).select(
        "group", (F.col("_period") + 1).alias("_period"), "_last.invoice_date", "_last.filename", F.lit(True).alias("_guest")
    )
    order = Window.partitionBy("group", "_period").orderBy("invoice_date", "filename")
    before = F.lag(F.struct("filename", "invoice_date")).over(order)
    return (
        dated.unionByName(guests, allowMissingColumns=True)
        .withColumn("_before", before)
        .withColumn("days_apart", F.date_diff("invoice_date", "_before.invoice_date"))
        .where(F.col("_guest").isNull() & (F.col("days_apart") <= max_days))
        .withColumn("earlier_filename", F.col("_before.filename"))
        .drop("_period", "_guest", "_before")
    )


def files_with_same_lines(pairs: DataFrame, line_items: DataFrame) -> DataFrame:
    """The ``filename`` of each pair whose two files hold the same lines equally often.

    ``pairs`` has ``filename`` and ``earlier_filename``. Lines are the same when their
    description, quantity and unit price are; the order of lines does not matter. One
    file's lines count up and the other's down, so equal files leave nothing.
    """
    sides = pairs.select(F.col("filename").alias("pair"), "filename", F.lit(1).alias("sign")).unionByName(
        pairs.select(F.col("filename").alias("pair"), F.col("earlier_filename").alias("filename"), F.lit(-1).alias("sign"))
    )
    kinds = (
        line_items.join(sides, "filename")
        .groupBy("pair", "description", "quantity", "unit_price")
        .agg(F.sum("sign").alias("left"))
    )
    return kinds.groupBy(F.col("pair").alias("filename")).agg(F.max(F.abs("left")).alias("left")).where("left = 0").drop("left")


def repeated_bills(t: SpendTables, max_days: int = 7) -> DataFrame:
    """Invoices with a close predecessor of the same amount from the same supplier, in any spelling."""
    current = (
        latest_invoices(t.invoices)
        .withColumn("invoice_date", parse_invoice_date("date"))
        .where((F.col("total_amount") > 0) & F.col("invoice_date").isNotNull() & (normalize_name(F.col("vendor")) != ""))
        .select(
            "filename",
            "vendor",
            "invoice_date",
            "total_amount",
            F.struct(normalize_name(F.col("vendor")), "total_amount").alias("group"),
        )
    )
    return close_predecessors(current, max_days)


def double_billed_invoices(t: SpendTables, max_days: int = 7) -> DataFrame:
    """Invoices that probably bill a purchase again under another file name.

    An earlier invoice of the same supplier has the same amount and is at most
    ``max_days`` older. ``same_lines`` tells whether the lines agree as well.
    """
    found = repeated_bills(t, max_days)
    same = files_with_same_lines(found, t.line_items).withColumn("same_lines", F.lit(True))
    return found.join(same, "filename", "left").select(
        "filename",
        "vendor",
        "invoice_date",
        "total_amount",
        "earlier_filename",
        "days_apart",
        F.coalesce("same_lines", F.lit(False)).alias("same_lines"),
    )


def line_totals(line_items: DataFrame) -> DataFrame:
    """Per file, its lines and what they add up to.

    A line's amount is its total price or else quantity times unit price. Lines without
    either are counted in ``unknown_lines`` and left out of ``restored_total``.
    """
    amount = F.coalesce(F.col("total_price").cast("decimal(38,8)"), F.col("quantity") * F.col("unit_price"))
    return line_items.groupBy("filename").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(amount.isNull()).alias("unknown_lines"),
        F.sum(amount).cast("decimal(38,8)").alias("restored_total"),
    )


def restored_totals(t: SpendTables) -> DataFrame:
    """The current invoice of every file, missing totals filled in from complete lines.

    ``restored`` marks filled totals. For invoices without a stated total, ``line_count``,
    ``unknown_lines``, ``restored_total`` and ``complete`` tell what the lines gave.
    """
    current = latest_invoices(t.invoices)
    missing = F.col("total_amount").isNull()
    lines = F.coalesce("line_count", F.lit(0))
    unknown = F.coalesce("unknown_lines", F.lit(0))
    found = current.join(line_totals(t.line_items), "filename", "left").select(
        *current.columns,
        F.when(missing, lines).alias("line_count"),
        F.when(missing, unknown).alias("unknown_lines"),
        F.when(missing, F.col("restored_total")).alias("restored_total"),
        F.when(missing, (lines > 0) & (unknown == 0)).alias("complete"),
    )
    filled = F.coalesce("total_amount", F.when(F.col("complete"), F.col("restored_total").cast("decimal(18,4)")))
    return found.withColumn("restored", missing & F.coalesce("complete", F.lit(False))).withColumn("total_amount", filled)


def payment_decisions(t: SpendTables, margin: Decimal = Decimal("1.1")) -> DataFrame:
    """The current invoice of every file with the sorted ``reasons`` to hold its payment.

    Besides the issues of the invoice row these are ``double_billed``, ``no_lines``,
    ``odd_price`` (a line far from the usual price of its product) and ``overstated``
    (a total over ``margin`` times the sum of the lines). Without a reason it can be paid.
    """
    current = SpendTables(latest_invoices(t.invoices), t.line_items)
    twice = repeated_bills(t).select("filename", F.lit(True).alias("twice"))
    odd = lines_at_odd_prices(t).select("filename", F.lit(True).alias("odd")).distinct()
    known = F.when(F.col("unknown_lines") == 0, F.col("restored_total").cast("decimal(28,8)"))
    found = [
        F.when(F.col("twice"), "double_billed"),
        F.when(F.col("line_count").isNull(), "no_lines"),
        F.when(F.col("odd"), "odd_price"),
        F.when((known >= 0) & (F.col("total_amount") > known * F.lit(margin)), "overstated"),
    ]
    return (
        invoice_issues(current)
        .join(line_totals(t.line_items), "filename", "left")
        .join(twice, "filename", "left")
        .join(odd, "filename", "left")
        .select(
            "filename",
            "vendor",
            "date",
            "total_amount",
            F.array_sort(F.concat("issues", F.array_compact(F.array(*found)))).alias("reasons"),
        )
    )


def month_close_restatement(t: SpendTables, close_day: int = 6) -> DataFrame:
    """Per supplier and month, spend as known when the month was closed and as known now.

    A month closes as ``close_day`` of the next month begins. An extraction of a file
    stands from its time until the next one, so one ordered pass over each file's
    extractions tells which of them stood when its own month closed, and which stands now.
    """
    record = F.struct("vendor", "date", "total_amount")
    versions = t.invoices.groupBy("filename", "extracted_at").agg(F.min(record).alias("_record"))
    following = F.lead("extracted_at").over(Window.partitionBy("filename").orderBy("extracted_at"))
    month = month_start(parse_invoice_date("_record.date"))
    closed = F.date_add(F.add_months("month", 1), close_day - 1).cast("timestamp_ntz")
    standing = (
        versions.select("filename", "extracted_at", "_record.*", month.alias("month"), following.alias("_next"))
        .where(nonblank("vendor") & F.col("month").isNotNull())
        .withColumn("at_close", (F.col("extracted_at") < closed) & (F.col("_next").isNull() | (F.col("_next") >= closed)))
        .withColumn("now", F.col("_next").isNull())
        .where("at_close or now")
    )
    amount = F.coalesce(F.col("total_amount"), F.lit(0))
    files = standing.groupBy("filename", "vendor", "month").agg(
        F.sum(F.when(F.col("at_close"), amount)).alias("at_close"), F.sum(F.when(F.col("now"), amount)).alias("now")
    )
    spend = {c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,4)") for c in ("at_close", "now")}
    return files.groupBy("vendor", "month").agg(
        spend["at_close"].alias("spend_at_close"),
        spend["now"].alias("spend_now"),
        (spend["now"] - spend["at_close"]).cast("decimal(28,4)").alias("change"),
        F.count_if(F.col("now").isNotNull() & F.col("at_close").isNull()).alias("late_files"),
    )


_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"
_DATE = (
    "CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END"
)

# DuckDB statements stating what the billing queries return.
DOUBLE_BILLED_INVOICES_SQL = f"""
WITH current AS (
  SELECT *, {_DATE} AS invoice_date,
         lower(regexp_replace(regexp_replace(vendor, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')) AS name
  FROM ({INVOICE_UPSERT_SQL})),
ordered AS (
  SELECT *, lag(filename) OVER w AS earlier_filename, invoice_date - lag(invoice_date) OVER w AS days_apart
  FROM current WHERE total_amount > 0 AND invoice_date IS NOT NULL AND name <> ''
  WINDOW w AS (PARTITION BY name, total_amount ORDER BY invoice_date, filename)),
lines AS (
  SELECT filename, list_sort(list((description, quantity, unit_price))) AS lines FROM line_items GROUP BY filename)
SELECT o.filename, vendor, invoice_date, total_amount, earlier_filename, CAST(days_apart AS INTEGER) AS days_apart,
       COALESCE(a.lines = b.lines, false) AS same_lines
FROM ordered o LEFT JOIN lines a ON a.filename = o.filename LEFT JOIN lines b ON b.filename = o.earlier_filename
WHERE days_apart <= 7
"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', {_DATE}) AS DATE) AS month FROM invoices WHERE ({_DATE}) IS NOT NULL),
known AS (
  SELECT m.month, i.*, row_number() OVER (PARTITION BY m.month, filename ORDER BY extracted_at DESC,
           vendor ASC NULLS FIRST, date ASC NULLS FIRST, total_amount ASC NULLS FIRST) AS place
  FROM months m JOIN invoices i ON i.extracted_at < CAST(m.month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)),
at_close AS (
  SELECT vendor, month, filename, COALESCE(total_amount, 0) AS amount FROM known
  WHERE place = 1 AND vendor <> '' AND date_trunc('month', {_DATE}) = month),
now AS (
  SELECT vendor, CAST(date_trunc('month', {_DATE}) AS DATE) AS month, filename, COALESCE(total_amount, 0) AS amount
  FROM ({INVOICE_UPSERT_SQL}) WHERE vendor <> '' AND ({_DATE}) IS NOT NULL)
SELECT vendor, month, CAST(COALESCE(SUM(c.amount), 0) AS DECIMAL(28,4)) AS spend_at_close,
       CAST(COALESCE(SUM(n.amount), 0) AS DECIMAL(28,4)) AS spend_now,
       CAST(COALESCE(SUM(n.amount), 0) - COALESCE(SUM(c.amount), 0) AS DECIMAL(28,4)) AS change,
       COUNT(*) FILTER (c.filename IS NULL) AS late_files
FROM at_close c FULL JOIN now n USING (vendor, month, filename) GROUP BY ALL
"""

_LINE_TOTALS = """
  SELECT filename, COUNT(*) AS line_count,
         COUNT(*) FILTER (total_price IS NULL AND quantity * unit_price IS NULL) AS unknown_lines,
         SUM(COALESCE(CAST(total_price AS DECIMAL(38,8)), quantity * unit_price)) AS restored_total
  FROM line_items GROUP BY filename"""

RESTORED_INVOICE_TOTALS_SQL = f"""
SELECT filename, vendor, date, COALESCE(line_count, 0) AS line_count, COALESCE(unknown_lines, 0) AS unknown_lines,
       restored_total, COALESCE(unknown_lines = 0, false) AS complete
FROM ({INVOICE_UPSERT_SQL}) LEFT JOIN ({_LINE_TOTALS}) USING (filename)
WHERE total_amount IS NULL
"""

PAYMENT_HOLDS_SQL = f"""
WITH current AS ({INVOICE_UPSERT_SQL}),
reasons AS (
  SELECT filename, unnest(issues) AS reason FROM ({VALIDATE_INVOICES_SQL.replace("FROM invoices i", "FROM current i")})
  UNION SELECT filename, 'double_billed' FROM ({DOUBLE_BILLED_INVOICES_SQL})
  UNION SELECT filename, 'no_lines' FROM current WHERE filename NOT IN (SELECT filename FROM line_items)
  UNION SELECT filename, 'odd_price' FROM line_items WHERE line_id IN (SELECT line_id FROM ({PRICE_OUTLIERS_SQL}))
  UNION SELECT filename, 'overstated' FROM current JOIN ({_LINE_TOTALS}) USING (filename)
        WHERE unknown_lines = 0 AND restored_total >= 0 AND total_amount * 10 > restored_total * 11)
SELECT filename, vendor, date, total_amount, list_sort(list(reason)) AS reasons
FROM current JOIN reasons USING (filename) GROUP BY ALL
"""
