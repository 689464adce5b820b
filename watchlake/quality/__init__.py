"""Data quality: parse profiles, row count reconciliation, and integrity and anomaly checks."""
