"""hearth: a Spark-native lake that relates home energy ratings to home sale prices.

Raw sale lines and energy certificates are cleaned into partitioned silver tables,
aggregated into one gold row per department and quarter, and analysed with plain
DataFrame operations, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
