"""Taxi data products composed from the generic operators."""
