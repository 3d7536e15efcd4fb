"""crashflow: crash-report analytics on Apache Spark.

Raw crash submissions and processed crash reports go in; typed reports,
stable crash signatures, daily fact tables, rankings, searches and
correlation reports come out.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own functions, so Catalyst
plans it and it scales with the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
