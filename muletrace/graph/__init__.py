"""Iterative graph algorithms over edge tables with the columns ``src`` and ``dst``."""
