"""Writing the store: scans, history, listings and account tables."""
