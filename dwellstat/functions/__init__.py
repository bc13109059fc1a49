"""Column expressions for label text, periods, categories and geography names."""
