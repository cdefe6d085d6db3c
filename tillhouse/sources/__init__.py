"""Declared schemas and file and JDBC readers for the order database's tables."""
