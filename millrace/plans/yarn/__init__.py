"""Yarn and mill planning: order recommendations, work in progress and yarn similarity."""
