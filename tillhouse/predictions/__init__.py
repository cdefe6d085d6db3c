"""Statistical models built on the marts: discount impact on margins and next-year predictions."""
