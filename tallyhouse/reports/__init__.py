"""Reports on raw transactions for the fraud dashboard and its analysts."""
