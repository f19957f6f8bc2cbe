"""Column expressions shared by the operators: text fields, typed JSON access and time formatting."""
