"""Whole jobs: rule-driven runs, imports, the member profile and ready-made reports."""
