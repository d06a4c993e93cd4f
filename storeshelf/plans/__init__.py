"""Whole jobs that chain sources, operators and sinks."""
