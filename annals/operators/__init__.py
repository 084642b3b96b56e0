"""DataFrame operators that work for any key and any set of tracked columns."""
