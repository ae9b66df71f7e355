"""Utilities that keep ordered, pairwise and graph computations parallel under key skew."""
