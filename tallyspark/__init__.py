"""tallyspark: spending analytics over raw account ledgers, written for Apache Spark.

The library turns uploaded statement lines into a typed transactions table and computes
spending reports, trailing-baseline spike detection and monthly forecasts over it. Every
analytic is a lazy ``DataFrame -> DataFrame`` transformation that takes optional grouping
``keys`` (for example ``("account_id",)``), so one job serves one ledger or millions of them.
"""

__version__ = "0.1.0"
