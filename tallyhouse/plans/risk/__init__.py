"""Risk pipelines: fraud, unpaid orders, trip lookup and vehicle recovery."""
