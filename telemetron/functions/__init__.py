"""Column-level building blocks: wire decoding and encoding, time and topics."""
