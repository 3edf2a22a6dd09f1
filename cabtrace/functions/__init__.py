"""Column expressions using Spark built-ins: geometry, time, polylines, CSV fields, rounding."""
