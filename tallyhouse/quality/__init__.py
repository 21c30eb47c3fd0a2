"""Data quality: declarative column tests and audits for diagnosing their failures."""
