"""Generic DataFrame operators, parameterised by column name, with no cricket-specific logic."""
