"""Algorithms over the whole link graph: scores, components, paths and cohesion."""
