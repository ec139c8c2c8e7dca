"""Spark ML models for lap times and tyres, with feature preparation and evaluation."""
