"""Streaming jobs that publish transactions as messages and update tables from them."""
