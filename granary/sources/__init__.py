"""Readers for the survey, codebook, area, bundle and upload tables."""
