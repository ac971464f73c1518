"""Column expressions shared by the operators. They build Catalyst expressions only; nothing here
runs Python per row."""
