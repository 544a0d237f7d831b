"""A Spark data warehouse for ride, payment, delivery and credit businesses."""

__version__ = "0.1.0"
