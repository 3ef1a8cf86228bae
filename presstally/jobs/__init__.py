"""Jobs that read inputs, apply the transformations in `plans` and write the results."""
