"""The silver, gold, check, report and load plans built from the operators."""
