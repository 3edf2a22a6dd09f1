"""Models trained on trip data. Each has a `fit` for historical data and an inference method."""
