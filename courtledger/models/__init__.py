"""Predictive and descriptive models of serve performance and match outcomes."""
