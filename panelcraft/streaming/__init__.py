"""Structured Streaming jobs: landed vendor deliveries and live trade prints."""
