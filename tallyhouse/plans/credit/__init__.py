"""Instalment loan approval and arrears reporting jobs."""
