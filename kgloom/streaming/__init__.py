"""Incremental jobs over tables read as streams."""
