"""Loading landed files as they arrive, with Structured Streaming."""
