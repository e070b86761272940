"""Explicit-schema readers for landed deliveries and the registry tables."""
