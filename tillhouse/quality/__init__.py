"""Data quality tests, and audits for diagnosing their failures."""
