"""DataFrame-in, DataFrame-out operators over the booking tables."""
