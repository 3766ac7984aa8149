"""DataFrame transformations for auditing and analysing polls and stored tables."""
