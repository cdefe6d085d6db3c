"""Business reports that read only from the six marts.

Reports look up marts by name, so they run against either a built warehouse or live models.
"""
