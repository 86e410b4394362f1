"""Build map-ready tracks from raw fixes: repair, simplification, smoothing, home estimation and stitching."""
