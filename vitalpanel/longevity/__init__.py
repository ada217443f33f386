"""Cleaning, reports, audits and models for the yearly life-expectancy panel."""
