"""Generic DataFrame operators with no publishing-specific logic."""
