"""File I/O and parsing of raw statements and API responses."""
