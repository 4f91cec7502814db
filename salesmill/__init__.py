"""Transform flat retail-sales extracts into Bronze, Silver and Gold tables on Spark, and analyse them."""

__version__ = "0.1.0"
