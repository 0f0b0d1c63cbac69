"""Structured Streaming versions of the silver cleaning and of gold."""
