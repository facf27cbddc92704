"""Readers of topic records and log lines, decoders, and sinks."""
