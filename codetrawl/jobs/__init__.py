"""Ready-to-run jobs: each takes a session and the folder of input tables.

Every job reads the input tables from the folder and returns a DataFrame; the
functions in :mod:`codetrawl.jobs.catalog` list them by name.
"""
