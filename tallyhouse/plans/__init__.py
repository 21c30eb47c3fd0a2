"""Batch models (landing, staging, star schema and marts) and the job that runs them."""
