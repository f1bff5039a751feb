"""Geospatial jobs: region tiling, distance joins and spatial clustering."""
