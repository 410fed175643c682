"""Building blocks for preparing language-model training text on Spark."""
