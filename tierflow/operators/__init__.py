"""Generic DataFrame operators, written over column names rather than one table."""
