"""Connected components of a link table."""

from precoflow.operators.components import connected_components

__all__ = ["connected_components"]
