"""Analyses of the warehouse tables, implemented as DataFrame transformations."""
