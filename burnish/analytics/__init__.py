"""Gold-layer analytics: customer value, segments, cohorts, periods, dimensions and data quality."""
