"""tillroll: retail order analytics on Spark.

Raw nested JSON order files are validated and flattened into two
month-partitioned Parquet fact tables (orders and order items).  Reports,
marts, customer analytics and data-quality checks are plain
``DataFrame -> DataFrame`` functions built from Spark's own expressions, so
Catalyst prunes, pushes down and plans them like any other query.
"""

__version__ = "0.1.0"
