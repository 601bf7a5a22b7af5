"""Whole-fleet compositions of the operators."""
