"""Event-time processing of the ride message streams."""
