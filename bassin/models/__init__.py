"""The eleven models: four typed staging tables, two intermediate views, two dimensions and three marts."""
