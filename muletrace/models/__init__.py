"""Evaluation of the signals against fraud labels, and models trained on labels or flags."""
