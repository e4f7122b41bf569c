"""Train, evaluate and run spam classifiers on Spark."""

__version__ = "0.1.0"
