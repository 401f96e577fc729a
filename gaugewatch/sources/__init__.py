"""Data sources and sinks: tables, message logs, CSV folders and the shared working folder."""
