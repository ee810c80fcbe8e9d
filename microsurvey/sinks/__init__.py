"""Report, bundle, spatial-layer and delimited-text writers."""
