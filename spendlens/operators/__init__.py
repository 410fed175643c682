"""Analyses over the invoice tables, each a function returning a lazy DataFrame."""
