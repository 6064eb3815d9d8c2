"""Structured Streaming jobs over a landing folder that receives transaction extract files."""
