"""marquee: Spark-native cleaning, matching, ranking and recommendation jobs for title catalogs.

The library is a set of functions over DataFrames and Columns. The caller owns the
SparkSession and the paths; jobs in :mod:`marquee.plans` read raw tables from a folder
argument, write their results into the lake rooted at the session's checkpoint folder,
and return the result as a DataFrame.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
