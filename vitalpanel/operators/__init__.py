"""Generic DataFrame transformations for any panel, parameterized by column name."""
