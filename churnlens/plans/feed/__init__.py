"""Reports and merges over the subscriber change feed."""
