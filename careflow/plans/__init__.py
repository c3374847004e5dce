"""Domain jobs built from the generic operators."""
