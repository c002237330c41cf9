"""Lending decisions and portfolio analytics."""
