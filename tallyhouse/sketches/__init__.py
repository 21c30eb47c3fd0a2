"""Approximate analytics using sketches and samples, for when exact results are not required."""
