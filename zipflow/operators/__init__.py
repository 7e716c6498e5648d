"""DataFrame -> DataFrame operators: parsing, counting, lookups, market tables."""
