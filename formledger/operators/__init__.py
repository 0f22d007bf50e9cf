"""Modelling and analysis operators: plain ``DataFrame -> DataFrame`` functions."""
