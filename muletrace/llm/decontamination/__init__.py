"""Detect benchmark contamination in a corpus using Wu-Manber multi-pattern search."""

from muletrace.llm.decontamination.scan import drop_contaminated, mark_contamination

__all__ = ["drop_contaminated", "mark_contamination"]
