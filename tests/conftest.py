"""Fixtures shared by all tests; the helpers themselves live in ``helpers``."""

from helpers import folder, odd_folder, small_folder, spark

__all__ = ["folder", "odd_folder", "small_folder", "spark"]
