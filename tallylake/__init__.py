"""Tallylake: a multi-tenant inventory lake and its analytics, built on PySpark."""

__version__ = "0.1.0"
