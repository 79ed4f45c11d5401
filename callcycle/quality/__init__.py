"""Data quality checks. Each returns a DataFrame; :mod:`.findings` decides whether the job fails."""
