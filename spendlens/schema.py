"""Declared schemas of the input tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

INVOICES = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("total_amount", MONEY),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

LINE_ITEMS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("filename", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", MONEY),
        T.StructField("unit_price", MONEY),
        T.StructField("total_price", MONEY),
    ]
)

DESCRIPTION_FIXES = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("new_description", T.StringType()),
        T.StructField("fixed_by", T.StringType()),
        T.StructField("fixed_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "invoices": INVOICES,
    "line_items": LINE_ITEMS,
    "description_fixes": DESCRIPTION_FIXES,
}
