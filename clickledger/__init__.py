"""Campaign attribution, order pricing and promotion analytics for e-commerce, built on Spark."""

__version__ = "0.1.0"
