"""Composed plans: the brand-share report and the jobs built on the operators."""
