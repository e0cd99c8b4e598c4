"""Detect and remove near-duplicate documents."""
