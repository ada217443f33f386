"""Model fitting from Spark-aggregated statistics whose size depends on the model, not the data."""
