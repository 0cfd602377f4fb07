"""Domain-independent DataFrame operators that take their keys and columns as arguments."""
