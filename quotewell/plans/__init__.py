"""Queries over prices, messages and polls, implemented as DataFrame transformations."""
