"""Readers for the project's tables and raw text lines, and text-report sinks."""
