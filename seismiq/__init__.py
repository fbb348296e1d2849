"""seismiq: earthquake catalog analytics on Spark.

Ingest feed pages and CSV exports, profile and clean the catalog, keep the
latest revision of each event, and run the catalog's analyses as lazy
DataFrame plans.
"""

__version__ = "0.1.0"
