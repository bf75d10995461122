"""Table storage and atomic multi-table transactions."""
