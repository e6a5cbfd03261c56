"""Retail analytics on Spark: staging, models, marts, checks and analyses over replicated shop tables."""

__version__ = "0.1.0"
