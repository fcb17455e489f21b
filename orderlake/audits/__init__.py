"""Read-only audits for issues that cleaning and the seven data quality checks cannot detect."""
