"""Structured Streaming loads with durable progress and idempotent result writes."""
