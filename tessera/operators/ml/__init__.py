"""Feature preparation, classification, evaluation metrics, dimensionality
reduction and clustering on Spark DataFrames and MLlib."""
