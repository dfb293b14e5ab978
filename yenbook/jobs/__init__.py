"""Jobs that modify the stored tables. Each job is atomic and idempotent."""
