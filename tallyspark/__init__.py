"""tallyspark: savings and investment transaction analytics on Apache Spark.

The library turns raw wallet transactions and their plan, user and asset
dimensions into a processed, signed ledger, and derives reports, audits,
streaming views and models from it. Every stage is a lazy DataFrame
transformation; only sinks and explicit jobs trigger Spark actions.
"""

from tallyspark.rules import LedgerRules, DEFAULT_RULES

__all__ = ["LedgerRules", "DEFAULT_RULES"]
