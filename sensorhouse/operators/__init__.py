"""Reusable, skew-tolerant DataFrame operators.

Each operator assumes that a single key or duplicated row may account for a third of its input, and
avoids shuffling such a group into one task.
"""
