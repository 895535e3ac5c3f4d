"""Models on scaled features: segments, principal components, mixtures and classifiers."""
