"""Models trained and applied on Spark. Each is evaluated on held-out data."""

# Default last fiscal year of the training data. Later years are held out for prediction.
LAST_TRAINING_YEAR = 2019
