"""Readers for the stored tables and the hand-written configuration."""
