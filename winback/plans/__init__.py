"""Reusable distributed query patterns that handle data skew."""
