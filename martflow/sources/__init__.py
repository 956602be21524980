"""Readers for landed topics and rule tables, with parsing and quarantine of unusable messages."""
