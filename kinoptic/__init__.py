"""Spark jobs for preprocessing, modelling and evaluating labelled motion recordings and fundus images."""

from kinoptic.session import create_session

__all__ = ["create_session"]
__version__ = "0.1.0"
