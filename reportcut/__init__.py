"""Spark jobs that cut fixed-width consumer credit reports into relational tables."""
