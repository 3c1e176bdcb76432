"""provisio: loan-portfolio impairment and expected-credit-loss analytics on Spark.

The package turns an applications table (one row per client) and a monthly
repayment history (one row per loan and month) into IFRS 9 stages, vintage and
exposure tables, a logistic probability-of-default scorecard, expected credit
loss, validation metrics, stress results and portfolio reports.

Everything is a function from DataFrames to DataFrames (``operators``) or from
Columns to Columns (``functions``); ``sources`` reads and writes tables,
``plans`` chains operators into the end-to-end jobs, and ``streaming`` keeps
staging tables current while history rows arrive.
"""

__version__ = "0.1.0"
