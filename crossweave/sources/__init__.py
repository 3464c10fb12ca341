"""Readers and writers for registries, crosswalks and persisted tables."""
