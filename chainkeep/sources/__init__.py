"""Readers of landed node data and the persisted block / transfer tables."""
