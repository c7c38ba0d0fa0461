"""DataFrame transformations that work on both static tables and streaming micro-batches."""
