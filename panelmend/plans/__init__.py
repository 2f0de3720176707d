"""Batch jobs for monthly credit records, built from the generic operators."""
