"""Column expression helpers. Each takes column names or Columns and returns a Column."""
