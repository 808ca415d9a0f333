"""DataFrame-in, DataFrame-out operators of the post pipeline."""
