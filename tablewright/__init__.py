"""tablewright: mapping-driven table migration and ranking on Apache Spark.

Every operator is a plain function over DataFrames or Columns, so it composes
with ``DataFrame.transform`` and is planned by Catalyst like any other query.
"""

__version__ = "0.1.0"
