"""Storage layer: input tables, CSV exports, output tables and their directories."""
