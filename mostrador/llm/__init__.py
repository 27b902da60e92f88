"""Training-data operators: near-duplicates, filters, scoring, mixing, sharding and token files."""
