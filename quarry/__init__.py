"""quarry: a Spark-native landing-zone engine.

It turns messy landed files and event streams into trustworthy keyed tables and
analyses them: parse CSV and JSON text, clean and type user records, profile and
score them against declarative quality rules, detect and absorb schema drift,
upsert into a snapshot-versioned account table with a dead-letter path, answer
the console's parameterised analytic queries, and report over run and query
logs. Every step is a DataFrame or Structured Streaming plan, so the work is
partitioned and shuffled by Spark rather than held on one machine.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
