"""Column expressions shared by the operators: field splitting, integer
validation, tokenisation and report rendering."""
