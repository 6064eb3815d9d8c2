"""ledgerlake: retail-bank landing extracts to staged tables, reports and a churn model on Spark.

Every operator is a function from DataFrames to a DataFrame, built from Spark's public
DataFrame API so that Catalyst prunes, pushes down and plans the work.  Jobs in
``ledgerlake.plans`` do the I/O; ``ledgerlake.streaming`` keeps staged data current from a
stream of extract deliveries.
"""

__version__ = "0.1.0"
