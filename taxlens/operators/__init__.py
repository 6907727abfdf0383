"""Reusable DataFrame operators: top-k and ranks, histograms, statistics, scaling, facets and models."""
