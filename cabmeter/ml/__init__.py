"""Tip-amount regression with MLlib."""
