"""The jobs: curation of the exports, the report, the warehouse load, merges across
loads, checks of raw exports and reports over the curated catalog tables."""
