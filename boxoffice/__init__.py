"""boxoffice: analytics for a cinema chain on Spark.

Venues, halls, films, screenings, customers, tickets and reviews are plain
DataFrames read from Parquet with declared schemas.  The library answers
audience and rating questions, validates the tables against their integrity
rules, applies feeds of ticket changes (in batch or with Structured
Streaming) to keep per-venue totals and an audit log current, and publishes
per-role extracts.  Every job is a DataFrame plan; nothing is collected to
the driver.
"""

__all__ = ["schema"]
