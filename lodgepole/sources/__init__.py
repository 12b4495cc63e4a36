"""Source schemas, source readers and the catalog sink."""
