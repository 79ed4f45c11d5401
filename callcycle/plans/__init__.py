"""Jobs that compose operators, run data quality checks and write the results."""
