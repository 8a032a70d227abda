"""Training-data operators: deduplication, filtering, mixing, packing, archiving and extraction."""
