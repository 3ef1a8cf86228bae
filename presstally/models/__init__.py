"""Models fitted to sales and catalog data. All are deterministic across reruns."""
