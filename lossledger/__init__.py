"""Snapshot ingestion of equipment-loss reports on Spark.

Dated CSV snapshots of scraped loss reports land in a staging area. This
package tags each landed file from its name, parses the free-text counts and
item lists into typed rows, interns proof URLs as stable surrogate keys, checks
declared constraints and loads the results into partitioned tables, all as
distributed DataFrame work.
"""

__version__ = "0.1.0"
