"""Near-real-time monitoring: streaming jobs and batch rebuilds."""
