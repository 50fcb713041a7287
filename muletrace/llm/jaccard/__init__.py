"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix."""

from muletrace.llm.jaccard.join import drop_near_duplicates, near_duplicate_classes
from muletrace.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_classes"]
