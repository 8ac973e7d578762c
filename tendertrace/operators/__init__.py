"""DataFrame transformations that build, filter, measure and validate event logs."""
