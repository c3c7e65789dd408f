"""Sketch-based approximations for queries that would otherwise need a full shuffle."""
