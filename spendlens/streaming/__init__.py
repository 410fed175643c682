"""Incremental versions of the analyses over invoice files as they arrive."""
