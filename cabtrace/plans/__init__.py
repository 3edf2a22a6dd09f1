"""Analytical queries. Each takes a store or raw records and returns a DataFrame."""
