"""Storage layer: scratch tables, versioned outputs and CSV exports."""
