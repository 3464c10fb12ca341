"""Generic, schema-agnostic DataFrame operators."""
