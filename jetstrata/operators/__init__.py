"""Reusable DataFrame transformations that tolerate skew, even with a third of rows on one key."""
