"""Reading input tables, and writing and publishing output tables."""
