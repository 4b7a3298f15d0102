"""Skew-resistant primitives for tables dominated by a single council, author or bill."""
