"""DataFrame-in, DataFrame-out operators. They never read or write the caller's tables."""
