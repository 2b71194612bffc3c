"""The curation jobs applied to export files that arrive in a landing folder, with
checkpointed Structured Streaming queries."""
