"""Where data comes from and goes to: envelope tables, landing folders,
CSV seeds, the request manifest and the rate-limited fetcher."""
