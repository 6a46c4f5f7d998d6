"""DataFrame-to-DataFrame transformations that never publish output or depend on the current time."""
