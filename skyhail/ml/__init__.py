"""Spark ML models for flight delay classification and pickup location clustering."""
