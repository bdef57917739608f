"""Classifiers, and the numerical routines that run inside per-series tasks."""
