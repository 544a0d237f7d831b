"""Ride orders: facts, dispatch, daily reports and the management overview."""
