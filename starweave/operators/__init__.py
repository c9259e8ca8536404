"""Reusable DataFrame transformations for ratings data."""
