"""Structured Streaming jobs over the balance-transfer feed."""
