"""DataFrame transforms for readings, estimates, customers, filings and their checks."""
