"""The reports and jobs of the package."""
