"""Exact k-means over integer vectors, pruned by zone maps along a Hilbert curve."""
