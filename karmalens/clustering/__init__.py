"""Integer k-means over user features, its variants and cluster quality metrics."""
