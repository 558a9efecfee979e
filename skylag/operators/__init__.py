"""DataFrame operators: warehouse layers, reports, ingest enrichment, features, metrics, checks."""
