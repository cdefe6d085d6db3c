"""Scheduled load, build, refresh and export jobs."""
