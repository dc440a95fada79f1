"""Reusable relational building blocks made of built-in Spark operators."""
