"""Space-traffic analytics on Spark.

Builds an orbit warehouse from repeated snapshots of element sets and of the
satellite catalogue: deduplicated element sets, a type 2 catalogue history,
manoeuvre and re-entry detection, population and ownership marts, close-approach
screening, data-quality checks and JSON feeds. Every operator is a function from
DataFrames to a DataFrame; jobs in :mod:`kessler.plans` read tables from a folder
and compose them.
"""

__version__ = "0.1.0"
