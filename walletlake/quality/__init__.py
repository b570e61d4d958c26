"""Data quality checks for feed deliveries and stores."""
