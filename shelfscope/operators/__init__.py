"""DataFrame transformations, grouped by pipeline stage."""
