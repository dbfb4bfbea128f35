"""Reusable relational operators: joins with a chosen strategy, rankings, graph components."""
