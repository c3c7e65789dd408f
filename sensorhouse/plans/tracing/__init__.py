"""Trace relationships between readings, sensors and products without all-pairs comparisons."""
