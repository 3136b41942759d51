"""Reusable, domain-agnostic DataFrame transformations, parameterised by column name."""
