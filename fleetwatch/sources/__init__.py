"""Readers for telemetry tables and message streams, and the sinks."""
