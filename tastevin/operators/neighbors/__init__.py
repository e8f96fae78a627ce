"""Nearest-neighbour join: ``join`` plans it, ``cells`` partitions space, ``tile`` runs the search."""

from tastevin.operators.neighbors.join import NeighborJoin
from tastevin.operators.neighbors.tile import METRICS

__all__ = ["METRICS", "NeighborJoin"]
