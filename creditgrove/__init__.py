"""Credit scoring on Spark: clean raw records, train a random forest and score a stream of requests."""

__version__ = "0.1.0"
