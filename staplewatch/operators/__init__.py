"""DataFrame transformations that process all price series at once."""
