"""DataFrame operators: ingest, lookups, aggregates, reports and analytics."""
