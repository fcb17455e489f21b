"""Business reports on curated orders. Amounts are never converted or summed across currencies."""
