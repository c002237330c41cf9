"""Exploratory data analysis of the modelling tables."""
