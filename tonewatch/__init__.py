"""Text sentiment classification on Spark: train, score a live stream, report on the results."""

__version__ = "0.1.0"
