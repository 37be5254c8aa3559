"""DataFrame-to-DataFrame operators: products, shape checks, windows, counts."""
