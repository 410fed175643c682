"""Supplier-spend analytics on Spark.

Given a table of extracted invoices and a table of their line items, the
package ranks suppliers, finds duplicate invoices, buckets spend by day, week,
month and season, measures price variability, recommends cheaper suppliers,
estimates savings and repairs badly extracted product names. Every analysis is
a lazy DataFrame built from Spark's own expressions and covers all suppliers in
one query.
"""

from spendlens.sources.tables import SpendTables, load_tables

__all__ = ["SpendTables", "load_tables"]
