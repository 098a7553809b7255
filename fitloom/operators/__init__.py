"""Generic, table-agnostic DataFrame operators."""
