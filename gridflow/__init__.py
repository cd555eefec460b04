"""Spark jobs for five-minute power and emissions readings from electricity facilities."""

__version__ = "0.1.0"
