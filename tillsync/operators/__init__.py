"""DataFrame -> DataFrame transformations and aggregates."""
