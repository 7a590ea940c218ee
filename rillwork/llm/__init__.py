"""Training data preparation for language models: corpus filtering, deduplication, mixing and packing."""
