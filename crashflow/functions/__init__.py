"""Column expressions shared by the operators: text, dates, versions, stacks, signatures, URLs."""
