"""Rating prediction, similarity search and recommendation on Apache Spark."""

__version__ = "0.1.0"
