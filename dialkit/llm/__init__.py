"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to the standard tables.
"""
