"""DataFrame transformations that prepare cohorts and compare scores."""
