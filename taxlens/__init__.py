"""taxlens: Spark-native analytics for state VAT (ICMS) audits.

Two areas share the package:

* the annual area consolidates monthly declarations by company group,
  reconciles them with digital tax books and presumed-credit claims, runs
  five audit rules and ranks groups for audit;
* the toll area matches toll-manufacturing shipments with their returns,
  summarises production and stock and ranks filings for audit.

Every query is a lazy ``DataFrame`` plan; stored tables, streams and models
live in their own subpackages.
"""

__version__ = "0.1.0"
