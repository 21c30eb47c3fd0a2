"""Input sources: Parquet datasets, CSV exports and message topics."""
