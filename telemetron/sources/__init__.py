"""Readers for the stored tables, the relay stream and the device catalog."""
