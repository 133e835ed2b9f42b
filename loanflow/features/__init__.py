"""Loan feature groups and the feature table that combines them."""
