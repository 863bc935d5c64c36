"""Feed declarations, landing readers, layered table storage and constant lookups."""
