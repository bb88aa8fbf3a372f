"""fernlake: Spark jobs for a developer-community data platform.

The library turns raw code-hosting events, chat messages and relational
extracts into typed, date-partitioned tables; loads them idempotently in
batch or as streams; pseudonymises personal data; and computes daily
rollups, quality reports, catalog views and search results.

Every public operator is a function from DataFrames to a DataFrame.  Jobs
that read the landed tables and write stores live in :mod:`fernlake.plans`
and take the folder that holds the input tables as an argument.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
