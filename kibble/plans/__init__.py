"""Pipelines composed from the operators: warehouse build, publishing, full refresh, merge."""
