"""Ready-made graph schemas."""

from kgloom.presets.biomedical import SCHEMA as BIOMEDICAL

__all__ = ["BIOMEDICAL"]
