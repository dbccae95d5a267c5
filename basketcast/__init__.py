"""Purchase-propensity features, labels, models and scores for loyalty-card data, on Spark."""
