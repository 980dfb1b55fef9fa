"""Data quality: declarative checks and suites, quarantine, and diagnostic reports."""
