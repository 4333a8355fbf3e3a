"""Credit-risk analytics over mobile-money transaction logs, built on Spark.

The package turns raw transaction logs into borrower-month features, model
datasets, exploratory statistics, evaluation tables and explanations. Every
operator is a DataFrame-to-DataFrame function; the jobs in ``plans`` read the
tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
