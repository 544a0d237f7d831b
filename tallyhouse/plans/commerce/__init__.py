"""Food delivery, retail and wholesale reporting jobs."""
