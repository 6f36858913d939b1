"""martforge: an order / part / supplier analytics warehouse built on Spark DataFrames.

Raw sources are staged, joined into dimensions and facts with exact decimal money,
summarised into reports, kept current by incremental merges, event-time day batches
and type 2 snapshots, checked for data quality with severities, and queried through
declared metrics. Every step is a function from DataFrames to a DataFrame; only the
modules in ``martforge.sources`` read or write storage.
"""

__version__ = "0.1.0"
