"""Generic DataFrame operators with no tariff-specific logic: columns, keys and sort order are parameters."""
