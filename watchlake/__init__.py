"""A bronze, silver and gold warehouse on Spark for a video and music streaming platform."""

from watchlake.layers import Layer
from watchlake.model import Model
from watchlake.session import build_session

__all__ = ["Layer", "Model", "build_session"]
