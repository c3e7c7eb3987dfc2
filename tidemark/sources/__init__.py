"""Readers, parsers and sinks for the raw event logs and topics."""
