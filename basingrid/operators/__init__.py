"""DataFrame-to-DataFrame transformations. Each processes all basins at once."""
