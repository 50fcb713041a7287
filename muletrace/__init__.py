"""Fraud analytics for payment networks on Apache Spark."""
