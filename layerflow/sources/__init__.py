"""Inputs and outputs: input tables, REST listing and fetch, raw zone, versioned tables."""
