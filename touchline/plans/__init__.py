"""The football warehouse: cleaning rules per entity, the dimensional model,
aggregates, serving queries, analytics, expansion and validation."""
