"""Management reports over the expense table and the ledger."""
