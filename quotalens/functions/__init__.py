"""Column expressions shared by every operator: cleaning rules and measures."""
