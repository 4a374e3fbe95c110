"""Readers for the shop's tables and landing-folder lines."""
