"""Whole runs that combine analyses over one input and write their outputs."""
