"""Data quality checks for constraints that neither the source nor the warehouse enforces."""
