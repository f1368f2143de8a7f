"""Operators for building training data: scans, filters, joins and tokenisation over whole text tables."""
