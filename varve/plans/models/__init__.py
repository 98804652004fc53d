"""Models that impute invalid values and predict corrections in the transaction feed."""
