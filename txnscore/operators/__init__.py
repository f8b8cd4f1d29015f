"""DataFrame transformations: features, labels, preprocessing, splits and metrics."""
