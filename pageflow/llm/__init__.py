"""Preparation of text corpora for language-model training.

Operators take and return DataFrames; ``jobs`` applies them with production
parameters to the tables of a folder. Nothing else in the library imports
this subpackage.
"""
