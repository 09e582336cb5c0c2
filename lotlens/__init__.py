"""Manufacturing lot analytics on Spark.

Aligns production, inspection and shipping records by manufacturing lot, scores how
complete each lot's data is, audits the tables against their schema rules, loads raw
spreadsheet exports, applies record changes and publishes the meeting reports. Every
job is a DataFrame transformation that Catalyst plans and Spark executes in parallel.
"""

from lotlens.sources.tables import Tables, read_table, read_tables

__all__ = ["Tables", "read_table", "read_tables"]
