"""Models built on plan and ledger data: suggestions, forecasts, typical profiles and anomaly detection."""
