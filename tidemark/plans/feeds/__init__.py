"""Auxiliary feeds: validator yields, deregistration standings and transfers."""
