"""Profiling, cleaning and loading of general ledger extracts, and ledger table maintenance."""
