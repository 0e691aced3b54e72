"""plateflow: order, loyalty and delivery analytics on Apache Spark.

Every job is a DataFrame -> DataFrame function built from Spark's own
operators, so Catalyst pushes filters into the Parquet scan, prunes columns
and plans joins; the per-job wrappers only read the feeds from a folder and,
where a job stages its result, write it as a table.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
