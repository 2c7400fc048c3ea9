"""Graph operators: DataFrame-to-DataFrame steps."""
