"""Audit checks for the period-end close: reconciliation, cut-off, duplicates, outliers and sampling."""
