"""Streaming jobs that replay stored tables and stop once all input is processed."""
