"""Models that impute missing product data and make predictions from the sales history."""
