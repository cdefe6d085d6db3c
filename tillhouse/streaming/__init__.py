"""Streaming jobs that ingest files as they arrive in a folder.

Each job processes the files added since its last run and then stops, or keeps running if the inbox
has a polling interval. Late data is always accepted, so there are no watermarks. State for lines
and orders is stored in warehouse tables rather than in executor memory.
"""
