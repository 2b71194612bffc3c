"""Operators for preparing language-model training text: tokenising, filtering,
deduplicating, extracting, archiving, scoring and packing documents."""
