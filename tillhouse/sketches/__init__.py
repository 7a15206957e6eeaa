"""Approximate non-additive metrics using mergeable, bounded-size sketches."""
