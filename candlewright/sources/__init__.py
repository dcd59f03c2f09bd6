"""Readers of stored tables, decoders of captured payloads, and sinks."""
