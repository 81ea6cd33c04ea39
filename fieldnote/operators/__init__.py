"""DataFrame operators: message decoding, context tables, as-of enrichment, counts."""
