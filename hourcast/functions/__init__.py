"""Column expressions: time arithmetic, calendar features, numbers, text and histograms."""
