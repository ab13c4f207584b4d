"""Spark pipelines that turn budget plan and general ledger spreadsheets into tables and reports."""

__version__ = "0.1.0"
