"""Data quality: quarantines, landing folder audits and reconciliation between layers."""
