"""Batch jobs that write output: store loading and repair, export validation and reporting."""
