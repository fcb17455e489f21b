"""Data quality checks, reports, the quality gate and diagnostics."""
