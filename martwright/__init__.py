"""Marketplace analytics on Spark: from CSV drops and change feeds to tested marts and reports."""

__version__ = "0.2.0"
