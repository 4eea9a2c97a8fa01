"""tabloom: turn large, messy tables into model-ready data and baseline classifiers on Spark."""

__version__ = "0.1.0"
