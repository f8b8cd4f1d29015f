"""Credit-risk scoring from transaction histories, on Spark."""

__version__ = "0.1.0"
