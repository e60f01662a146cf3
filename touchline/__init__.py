"""touchline: a layered football data warehouse built on Spark DataFrames.

Raw CSV extracts are landed as text with lineage (bronze), cleaned and typed
under declared quality rules with a reject log and an audit trail (silver),
loaded into dimensions and facts through repeatable upserts (gold), and
summarised into stored aggregates and serving queries.  Every job is a
DataFrame plan; file access stays at the edges.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
