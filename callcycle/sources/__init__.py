"""Data sources: landing tables, delivery listings, and CSV and workbook files."""
