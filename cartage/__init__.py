"""Cartage: a Spark lakehouse for a retail chain and the truck fleet that supplies it."""

__version__ = "0.1.0"
