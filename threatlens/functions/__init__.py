"""Column-level helpers: addresses, signatures, statistics."""
