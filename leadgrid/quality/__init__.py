"""Declarative data quality checks and the gates built from them."""
