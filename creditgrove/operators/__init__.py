"""DataFrame operators for profiling, cleaning and decoding credit data."""
