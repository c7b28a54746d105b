"""Column builders shared by the reports."""
