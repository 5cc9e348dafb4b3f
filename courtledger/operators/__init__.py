"""Generic DataFrame operators, parameterised by column name, with no tennis-specific logic."""
