"""Ratings and predictive models."""
