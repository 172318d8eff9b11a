"""A Spark warehouse for company annual reports and quarterly tax figures."""

__version__ = "0.2.0"
