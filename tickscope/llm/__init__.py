"""Training-data operators over a ``documents`` table: scoring, filtering, deduplication, packing."""
