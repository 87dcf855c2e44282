"""Read deliveries and tables, and write results."""
