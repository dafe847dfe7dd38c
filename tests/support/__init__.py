"""Test helpers: small input builders, comparisons, and pure-Python reference implementations of the jobs."""
