"""End-to-end plans: loading a bundle, the current snapshot, lookups, search."""
