"""End-to-end warehouse jobs: seed, ingest, build, check, refresh and repair."""
