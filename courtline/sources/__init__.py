"""Readers of the landed feed tables and the live message envelope."""
