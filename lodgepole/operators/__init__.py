"""Reusable relational building blocks shared by the layer tables and reports."""
