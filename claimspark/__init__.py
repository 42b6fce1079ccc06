"""claimspark: health-insurance claim adjudication and analytics on Apache Spark.

Claims arrive from health facilities in bulk. The library checks them against
coverage, price-list, frequency and waiting-period rules, values them under
deductibles, co-insurance and ceilings, applies review and status changes
while keeping their history, and produces claim searches, reports and
utilisation indicators. Every operator is a function from DataFrames to
DataFrames over whole tables; jobs in :mod:`claimspark.jobs` wire them to
Parquet folders.
"""

__version__ = "0.1.0"
