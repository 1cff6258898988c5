"""DataFrame operators: state, lookups, supersession, aggregations."""
