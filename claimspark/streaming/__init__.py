"""Structured Streaming jobs over arriving check-ins and claim versions."""
