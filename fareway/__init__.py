"""Trip-record analytics on Spark.

Validates monthly taxi-trip files, refines them through bronze, silver and
gold layers, builds the analytics models and answers report questions about
demand, revenue, speed, tipping and passengers. Every step is a Spark
DataFrame transformation; storage is plain Parquet under a caller-chosen root.
"""

__version__ = "0.1.0"
