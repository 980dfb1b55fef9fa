"""Incremental table updates from change feeds, without full reloads."""
