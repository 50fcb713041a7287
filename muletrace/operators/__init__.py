"""Fraud signals and reports, implemented as DataFrame transformations."""
