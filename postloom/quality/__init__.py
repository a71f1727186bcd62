"""Declarative validation rules, data quality checks and reports."""
