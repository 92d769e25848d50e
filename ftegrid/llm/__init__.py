"""Training-data operators: scoring, near-duplicate search, mixing, sharding and packing of documents."""
