"""DataFrame -> DataFrame transforms: cleaning, the report, reports over curated tables,
data-quality checks, merges across loads, identity clusters and models."""
