"""Column expressions shared by operators: values, dates, interactions, text."""
