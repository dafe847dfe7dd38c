"""Analytical warehouse queries that supplement the weekly report."""
