"""Finding and redacting personal data with nothing but SQL functions."""
