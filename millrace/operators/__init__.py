"""Skew-tolerant DataFrame transformations for routing, ordering, tree traversal and time series."""
