"""Column expressions for business logic, implemented with built-in Spark functions only."""
