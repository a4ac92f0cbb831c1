"""Column expressions and the vectorised window-feature kernel."""
