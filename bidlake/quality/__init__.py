"""Data quality checks for issues that a refresh would hide, and reconciliation of the feed with its export."""
