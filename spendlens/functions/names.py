"""Product-name expressions: cleaning, normalising and repair names.

All are Spark column expressions with Unicode-aware regular expressions, so
name work stays in whole-stage code over the full table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space and digits in the Unicode sense.
_WS = r"(?U)\s"
_LEAD_METADATA = r"(?U)^\d+\s+\d+\.\d+\s+\d+"
_ALL_DIGITS = r"(?U)^\d+\z"
_DECIMAL = r"(?U)^\d+\.\d+\z"
# A whole description that is only extraction metadata, e.g. '0 10.00 318804'.
METADATA_ONLY = r"^[0-9]+ [0-9]+\.[0-9]+ [0-9]+\z"


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")


def collapse_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)\s+", " ")


def normalize_name(c: Column) -> Column:
    """Outer white space removed, inner runs made one space, lower case."""
    return F.lower(collapse_ws(strip_ws(c)))


def is_metadata_only(c: Column) -> Column:
    return c.rlike(METADATA_ONLY)


def _clean_from_parts(c: Column, t: Column, tokens: Column) -> Column:
    n = F.size(tokens)
    lead = t.rlike(_LEAD_METADATA)
    tail = F.array_join(F.slice(tokens, F.lit(4), F.greatest(n - 3, F.lit(1))), " ")
    words = F.filter(
        tokens,
        lambda x: (F.length(x) > 2) & ~x.rlike(_ALL_DIGITS) & ~x.rlike(_DECIMAL),
    )
    collapsed = F.array_join(tokens, " ")
    return (
        F.when(c.isNull() | (c == ""), F.lit("Unknown Product"))
        .when(lead & (n >= 4) & (F.length(tail) > 2), tail)
        .when(lead & (n == 3), t)
        .when(F.size(words) > 0, F.array_join(words, " "))
        .when(collapsed != "", collapsed)
        .otherwise(F.lit("Product"))
    )


def with_clean_name(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` plus ``target``, the cleaned name of column ``source``.

    The stripped text and its tokens are computed once as columns of their
    own, so the rules below them do not repeat the regular expressions.
    """
    c = F.col(source)
    staged = df.withColumn("_clean_t", strip_ws(c)).withColumn(
        "_clean_tokens", F.filter(F.split(F.col("_clean_t"), r"(?U)\s+"), lambda x: x != "")
    )
    return staged.withColumn(
        target, _clean_from_parts(c, F.col("_clean_t"), F.col("_clean_tokens"))
    ).drop("_clean_t", "_clean_tokens")


def clean_product_name(c: Column) -> Column:
    """Readable product name from an extracted description.

    The first rule that applies wins:
    1. NULL or empty gives ``Unknown Product``.
    2. Text that starts with ``<digits> <digits.digits> <digits>``: with four or
       more tokens, tokens four onward if longer than two characters; with
       exactly three tokens, the stripped text unchanged.
    3. Tokens longer than two characters that are neither all digits nor a
       decimal number, joined by one space, if any.
    4. The stripped text with white-space runs collapsed, or ``Product``.
    """
    t = strip_ws(c)
    tokens = F.filter(F.split(t, r"(?U)\s+"), lambda x: x != "")
    return _clean_from_parts(c, t, tokens)


def repair_name(category: Column, unit_price: Column, quantity: Column) -> Column:
    """Replacement name for a metadata-only description.

    Built from the category and a price band, or from a price band alone when
    the category is blank or ``general``; a NULL price is the lowest band.
    ``(Qty: q)`` is appended when more than one unit was bought.
    """
    p = unit_price
    named = category.isNotNull() & (category != "") & (F.lower(category) != "general")
    with_category = F.concat(
        F.when(p > 50, "Premium ")
        .when(p > 25, "Standard ")
        .when(p > 10, "Basic ")
        .otherwise("Economy "),
        category,
    )
    generic = (
        F.when(p > 100, "Premium Equipment & Supplies")
        .when(p > 50, "High-Value Restaurant Items")
        .when(p > 25, "Standard Food & Supplies")
        .when(p > 15, "Basic Food Items")
        .when(p > 5, "Economy Food & Supplies")
        .otherwise("Low-Cost Essentials")
    )
    base = F.when(named, with_category).otherwise(generic)
    qty = F.concat(F.lit(" (Qty: "), quantity.cast("double").cast("string"), F.lit(")"))
    return F.when(quantity > 1, F.concat(base, qty)).otherwise(base)
