"""Preparing web documents for language-model training: one module per operation."""
