"""Column expressions for cleaning and rendering cells and for parsing SQL text."""
