"""Approximate aggregations using bounded-size sketches with documented error bounds."""
