"""Generic DataFrame operators, independent of the platform's tables."""
