"""Relational operators over trips, stations and observations."""
