"""Readers and writers: input tables, versioned output, tile stores, GeoJSON and GeoTIFF."""
