"""DataFrame-to-DataFrame transformations of GPS data, independent of storage paths."""
