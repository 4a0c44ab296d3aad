"""The mill's jobs, one package per business area.

In each package the logic is plain functions from DataFrames to DataFrames. ``jobs.py`` runs them
from the source tables to published files, and ``queries.py`` offers every result as a function of
a session and a data folder.
"""
